-- The rows and orders in the log and in each summary.
SELECT 'staging' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS order_count FROM delivery_log
UNION ALL
SELECT 'delivery_statistics', count(*), coalesce(sum(total_orders), 0)::BIGINT FROM $delivery_statistics
UNION ALL
SELECT 'requestor_statistics', count(*), coalesce(sum(total_orders_placed), 0)::BIGINT FROM $requestor_statistics
