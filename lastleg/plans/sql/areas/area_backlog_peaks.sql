-- The most orders open in each PIN at any moment of a day at which one was anchored.
WITH spans AS (
    SELECT a.order_id, a.pin_code, a.pending_at, coalesce(min(e.event_ts), a.pending_at + INTERVAL 3 HOUR) AS closed_at
    FROM $order_anchor a
    LEFT JOIN $timed_events e
        ON e.order_id = a.order_id AND e.event_ts >= a.pending_at AND e.status IN ('Delivered', 'Returned', 'Cancelled')
    GROUP BY a.order_id, a.pin_code, a.pending_at
), readings AS (
    SELECT s.order_id, s.pin_code, s.pending_at, count(o.order_id) AS open_orders
    FROM spans s
    LEFT JOIN spans o
        ON o.pin_code IS NOT DISTINCT FROM s.pin_code AND o.pending_at <= s.pending_at AND s.pending_at < o.closed_at
    GROUP BY ALL
)
SELECT
    pin_code,
    pending_at::DATE AS order_day,
    count(*) AS opened,
    max(open_orders) AS peak_open,
    first(pending_at ORDER BY open_orders DESC, pending_at) AS peak_at
FROM readings
GROUP BY ALL
