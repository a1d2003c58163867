-- The natural keys of the log that hold a null or repeat.
SELECT
    order_id, order_status, event_ts,
    count(*) AS row_count,
    count(DISTINCT (requestor_id, partner_id, pin_code)) AS distinct_rows,
    order_id IS NULL OR order_status IS NULL OR event_ts IS NULL AS has_null
FROM delivery_log
GROUP BY order_id, order_status, event_ts
HAVING has_null OR row_count > 1
