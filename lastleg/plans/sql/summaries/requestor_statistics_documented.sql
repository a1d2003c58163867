-- The requestor summary with each order dated by its anchor and timed to the first delivery after it.
WITH facts AS (
    SELECT f.* REPLACE (
        coalesce(month(pending_at), month_of_order)::INT AS month_of_order,
        coalesce(year(pending_at), year_of_order)::INT AS year_of_order,
        (10000 * date_diff('second', pending_at, delivered_at) + 30) // 60 * 0.0001 AS minutes_to_deliver
    )
    FROM $order_facts f
    LEFT JOIN $order_milestones m ON m.order_id = f.order_id
)
SELECT * FROM $requestor_months
