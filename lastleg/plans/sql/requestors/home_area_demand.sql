-- The requestors at home in each PIN and month, and where they were the month before.
WITH homes AS (
    SELECT
        requestor_id,
        order_month,
        first(pin_code ORDER BY in_pin DESC, pin_code NULLS LAST) AS pin_code,
        sum(in_pin) AS order_count,
        max(in_pin) AS home_orders
    FROM (SELECT requestor_id, order_month, pin_code, count(*) AS in_pin FROM $placed_orders GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    h.order_month,
    h.pin_code,
    count(*) AS requestors,
    sum(h.order_count)::BIGINT AS order_count,
    sum(h.home_orders)::BIGINT AS home_orders,
    count(earlier.requestor_id) FILTER (earlier.pin_code IS NOT DISTINCT FROM h.pin_code) AS stayed,
    count(earlier.requestor_id) FILTER (earlier.pin_code IS DISTINCT FROM h.pin_code) AS moved_in
FROM homes h
LEFT JOIN homes earlier
    ON earlier.requestor_id = h.requestor_id AND earlier.order_month = h.order_month - INTERVAL 1 MONTH
GROUP BY ALL
