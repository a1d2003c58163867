-- A gap-free daily series of orders per PIN.
WITH anchors AS (SELECT *, pending_at::DATE AS order_day FROM $order_anchor WHERE pin_code IS NOT NULL),
calendar AS (
    SELECT pin_code, unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day
    FROM anchors
    GROUP BY pin_code
)
SELECT
    *,
    (sum(order_count) OVER (series ROWS 6 PRECEDING))::BIGINT AS week_orders,
    (lag(order_count, 7) OVER series + lag(order_count, 14) OVER series + lag(order_count, 21) OVER series
        + lag(order_count, 28) OVER series) / 4 AS usual_orders,
    coalesce(order_count >= 5 AND order_count > 2 * usual_orders, false) AS is_surge
FROM (
    SELECT pin_code, order_day, count(order_id) AS order_count
    FROM calendar
    LEFT JOIN anchors USING (pin_code, order_day)
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY pin_code ORDER BY order_day)
