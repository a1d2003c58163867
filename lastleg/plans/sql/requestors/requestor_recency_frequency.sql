-- Each requestor's quintile for recency and for frequency.
SELECT
    *,
    date_diff('day', last_order_at::DATE, (max(last_order_at) OVER ())::DATE)::INT AS idle_days,
    (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score
FROM (SELECT requestor_id, count(*) AS order_count, max(placed_at) AS last_order_at FROM $placed_orders GROUP BY ALL)
