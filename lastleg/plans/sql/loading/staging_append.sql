-- The log and every load, each row with the load that brought it.
SELECT *, NULL::INT AS load_no FROM delivery_log
UNION ALL BY NAME
SELECT * EXCLUDE (arrival_id, received_at) FROM delivery_feed
