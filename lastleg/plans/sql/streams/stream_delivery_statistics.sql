-- The documented partner summary of the feed as a whole.
WITH delivery_log AS $feed_events
SELECT * FROM $delivery_statistics_documented
