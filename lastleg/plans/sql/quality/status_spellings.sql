-- Each exact spelling of a status and what it stands for.
SELECT order_status, status_name, count(*) AS event_rows, count(DISTINCT order_id) AS order_count
FROM delivery_log
LEFT JOIN status_catalog ON lower(strip_accents(order_status)) = lower(status_name)
GROUP BY ALL
