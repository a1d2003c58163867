-- The statuses that one partner reported ten times or more for one order.
SELECT
    order_id,
    partner_id,
    status AS status_name,
    count(*) AS event_rows,
    min(event_ts) AS first_event_at,
    max(event_ts) AS last_event_at
FROM $recognised_events
WHERE order_id IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
