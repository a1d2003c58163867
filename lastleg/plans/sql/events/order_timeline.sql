-- Each order's events in sequence.
SELECT
    order_id,
    (row_number() OVER timeline)::INT AS event_no,
    requestor_id, partner_id, pin_code, order_status, event_ts,
    date_diff('second', lag(event_ts) OVER timeline, event_ts) AS gap_seconds
FROM delivery_log e
LEFT JOIN status_catalog c ON lower(strip_accents(e.order_status)) = lower(c.status_name)
WHERE order_id IS NOT NULL
WINDOW timeline AS (
    PARTITION BY order_id
    ORDER BY event_ts NULLS FIRST, status_rank NULLS FIRST, partner_id NULLS FIRST, pin_code NULLS FIRST,
        order_status NULLS FIRST, requestor_id NULLS FIRST
)
