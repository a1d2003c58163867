-- The events whose requestor is more than spaces.
SELECT * FROM $event_scan WHERE regexp_matches(requestor_id, '[^ ]')
