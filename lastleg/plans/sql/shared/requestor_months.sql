-- The requestor summary of the caller's order `facts`. Halves go away from zero, in whole numbers.
WITH sums AS (
    SELECT
        requestor_id, month_of_order, year_of_order,
        count(order_id) AS placed,
        sum(is_delivered)::BIGINT AS delivered,
        sum(is_cancelled)::BIGINT AS cancelled,
        sum(is_failed)::BIGINT AS failed,
        (sum(minutes_to_deliver) * 10000)::BIGINT AS time_units,
        100 * count(minutes_to_deliver) AS divisor
    FROM facts
    WHERE month_of_order IS NOT NULL
    GROUP BY ALL
), winners AS (
    SELECT
        requestor_id, month_of_order, year_of_order,
        first(pin_code ORDER BY in_pin DESC, pin_code NULLS LAST) AS most_used_pin,
        first(delivering_partner ORDER BY by_partner DESC, delivering_partner) AS most_frequent_partner_id
    FROM (
        SELECT
            *,
            count(*) OVER (PARTITION BY requestor_id, month_of_order, year_of_order, pin_code) AS in_pin,
            count(delivering_partner)
                OVER (PARTITION BY requestor_id, month_of_order, year_of_order, delivering_partner) AS by_partner
        FROM facts
    )
    GROUP BY ALL
)
SELECT
    requestor_id,
    month_of_order,
    year_of_order,
    placed::INT AS total_orders_placed,
    delivered::INT AS total_delivered,
    cancelled::INT AS total_cancelled,
    failed::INT AS total_delivery_failed,
    ((20000 * cancelled + placed) // nullif(2 * placed, 0) * 0.01)::DECIMAL(5, 2) AS cancellation_rate,
    ((20000 * failed + placed) // nullif(2 * placed, 0) * 0.01)::DECIMAL(5, 2) AS failure_rate,
    (sign(time_units) * ((2 * abs(time_units) + divisor) // nullif(2 * divisor, 0)) * 0.01)::DECIMAL(10, 2)
        AS avg_time_to_deliver,
    most_used_pin,
    most_frequent_partner_id
FROM sums
JOIN winners USING (requestor_id, month_of_order, year_of_order)
