-- Counts per PIN and quarter hour of the events that arrived within the hour.
WITH delivery_log AS (SELECT * FROM delivery_feed WHERE event_ts >= received_at - INTERVAL 60 MINUTE)
SELECT
    pin_code,
    time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start,
    count(*) AS event_rows,
    count(*) FILTER (status = 'PendingAssignment') AS pending,
    count(*) FILTER (status = 'Accepted') AS accepted,
    count(*) FILTER (status = 'Delivered') AS delivered,
    count(*) FILTER (status = 'Cancelled') AS cancelled,
    count(*) FILTER (status = 'DeliveryFailed') AS failed
FROM $recognised_events
GROUP BY ALL
