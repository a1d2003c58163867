-- Each pickup with every delivery of its order in the next 90 minutes.
WITH delivery_log AS $feed_events,
moments AS (SELECT DISTINCT order_id, status, event_ts FROM $timed_events)
SELECT p.order_id, p.event_ts AS picked_up_at, d.event_ts AS delivered_at,
    date_diff('second', p.event_ts, d.event_ts) AS ride_seconds
FROM (FROM moments WHERE status = 'PickedUp') p
LEFT JOIN (FROM moments WHERE status = 'Delivered') d
    ON d.order_id = p.order_id AND d.event_ts BETWEEN p.event_ts AND p.event_ts + INTERVAL 90 MINUTE
