-- The latest event with a known status of each order.
SELECT
    order_id, status_name, is_final, partner_id, pin_code,
    min(event_ts) OVER (PARTITION BY order_id) AS first_event_at,
    event_ts AS last_event_at
FROM $log_and_feed e
JOIN status_catalog c ON lower(strip_accents(e.order_status)) = lower(c.status_name)
WHERE order_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY event_ts DESC, status_rank DESC, partner_id DESC NULLS LAST, pin_code DESC NULLS LAST
) = 1
