-- The minutes from each order's first event to its last.
SELECT
    order_id,
    min(event_ts) AS first_event_at,
    max(event_ts) AS last_event_at,
    ((10000 * date_diff('second', min(event_ts), max(event_ts)) + 30) // 60 * 0.0001)::DECIMAL(18, 4) AS open_minutes
FROM $timed_events
GROUP BY order_id
