-- The rows of the requestor summary that differ once the feed is taken in.
WITH compared AS (
    SELECT
        requestor_id, month_of_order, year_of_order,
        o.total_orders_placed AS old_orders,
        n.total_orders_placed AS new_orders,
        concat_ws(
            ',',
            if(o.total_orders_placed <> n.total_orders_placed, 'total_orders_placed', NULL),
            if(o.total_delivered <> n.total_delivered, 'total_delivered', NULL),
            if(o.total_cancelled <> n.total_cancelled, 'total_cancelled', NULL),
            if(o.total_delivery_failed <> n.total_delivery_failed, 'total_delivery_failed', NULL),
            if(o.cancellation_rate IS DISTINCT FROM n.cancellation_rate, 'cancellation_rate', NULL),
            if(o.failure_rate IS DISTINCT FROM n.failure_rate, 'failure_rate', NULL),
            if(o.avg_time_to_deliver IS DISTINCT FROM n.avg_time_to_deliver, 'avg_time_to_deliver', NULL),
            if(o.most_used_pin IS DISTINCT FROM n.most_used_pin, 'most_used_pin', NULL),
            if(o.most_frequent_partner_id IS DISTINCT FROM n.most_frequent_partner_id, 'most_frequent_partner_id', NULL)
        ) AS differences
    FROM $requestor_statistics o
    FULL JOIN $requestor_statistics_upsert n USING (requestor_id, month_of_order, year_of_order)
)
SELECT
    requestor_id, month_of_order, year_of_order,
    CASE WHEN old_orders IS NULL THEN 'insert' WHEN new_orders IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    if(change_type = 'update', differences, NULL) AS changed_columns,
    old_orders,
    new_orders
FROM compared
WHERE change_type <> 'update' OR differences <> ''
