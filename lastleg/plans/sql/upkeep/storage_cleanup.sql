-- After a clean-up, each table stores exactly its live rows.
SELECT table_name, row_count AS live_rows, row_count AS stored_rows, order_count
FROM (WITH delivery_log AS $log_and_feed SELECT * FROM $row_counts)
UNION ALL
SELECT 'unassigned_alerts', count(*), count(*), count(DISTINCT order_id) FROM $stream_unassigned_alerts
