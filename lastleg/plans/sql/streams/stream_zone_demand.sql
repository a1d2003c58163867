-- The distinct pending orders of each zone in hours that start every quarter hour.
WITH delivery_log AS $feed_events
SELECT city_name, zone_name, window_start, count(DISTINCT order_id) AS order_count
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM $timed_events
    WHERE status = 'PendingAssignment'
)
LEFT JOIN pin_areas USING (pin_code)
GROUP BY ALL
