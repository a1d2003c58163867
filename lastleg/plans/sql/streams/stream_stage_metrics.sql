-- The stage metrics of the feed as a whole.
WITH delivery_log AS $feed_events
SELECT * FROM $stage_metrics
