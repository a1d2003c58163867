-- What followed each order's first failed delivery.
WITH e AS $timed_events,
failures AS (
    SELECT order_id, partner_id, event_ts AS failed_at
    FROM e
    WHERE status = 'DeliveryFailed'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, partner_id NULLS FIRST) = 1
)
SELECT
    f.*,
    min(event_ts) FILTER (status = 'ReturningtoStore') AS returning_at,
    min(event_ts) FILTER (status = 'Returned') AS returned_at,
    min(event_ts) FILTER (status = 'Delivered') AS redelivered_at,
    CASE
        WHEN redelivered_at IS NOT NULL THEN 'redelivered'
        WHEN returned_at IS NOT NULL THEN 'returned'
        WHEN returning_at IS NOT NULL THEN 'returning'
        ELSE 'unresolved'
    END AS outcome,
    date_diff('second', failed_at, coalesce(redelivered_at, returned_at)) AS resolution_seconds
FROM failures f
JOIN e ON e.order_id = f.order_id AND e.event_ts >= f.failed_at
GROUP BY f.order_id, f.partner_id, f.failed_at
