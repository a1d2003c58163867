-- The log once every load has been appended.
SELECT * FROM delivery_log UNION ALL BY NAME SELECT * FROM $feed_events
