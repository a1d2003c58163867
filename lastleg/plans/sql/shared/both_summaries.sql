-- The main figures of the two summaries in one shape.
SELECT
    'delivery_statistics' AS table_name, partner_id AS member_id, pin_code, month_of_order, year_of_order,
    total_orders AS order_count, total_delivered, total_cancelled, total_delivery_failed,
    time_to_deliver AS delivery_minutes, NULL::VARCHAR AS most_frequent_partner_id
FROM $delivery_statistics
UNION ALL
SELECT
    'requestor_statistics', requestor_id, most_used_pin, month_of_order, year_of_order,
    total_orders_placed, total_delivered, total_cancelled, total_delivery_failed,
    avg_time_to_deliver, most_frequent_partner_id
FROM $requestor_statistics
