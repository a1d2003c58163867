-- The requestors with an order that has no time.
SELECT
    requestor_id,
    count(*) FILTER (placed_at IS NULL) AS undated_orders,
    (sum(row_count) FILTER (placed_at IS NULL))::BIGINT AS event_rows,
    count(placed_at) AS dated_orders
FROM (
    SELECT requestor_id, order_id, min(event_ts) AS placed_at, count(*) AS row_count FROM $requestor_events GROUP BY ALL
)
GROUP BY requestor_id
HAVING undated_orders > 0
