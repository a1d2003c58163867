-- The ten busiest requestor-months.
SELECT * FROM $requestor_report ORDER BY -total_orders_placed, requestor_id, year_of_order, month_of_order LIMIT 10
