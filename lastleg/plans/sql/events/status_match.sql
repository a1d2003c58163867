-- Every event with the proper spelling of its status.
SELECT * EXCLUDE (status), status AS status_name FROM $recognised_events
