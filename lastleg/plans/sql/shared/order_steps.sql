-- Each order's distinct pairs of a time and a catalogued status, in sequence.
SELECT
    *,
    row_number() OVER steps AS step_no,
    lag(status_name) OVER steps AS previous_status,
    lead(status_name) OVER steps AS next_status,
    lead(event_ts) OVER steps AS next_ts
FROM (
    SELECT DISTINCT e.order_id, e.event_ts, c.status_name, c.status_rank, c.is_final
    FROM delivery_log e
    JOIN status_catalog c ON lower(strip_accents(e.order_status)) = lower(c.status_name)
    WHERE e.order_id IS NOT NULL AND e.event_ts IS NOT NULL
)
WINDOW steps AS (PARTITION BY order_id ORDER BY event_ts, status_rank)
