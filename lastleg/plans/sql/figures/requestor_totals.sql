-- The order counts of the requestor summary.
SELECT requestor_id, month_of_order, year_of_order, COLUMNS('^total_') FROM $requestor_statistics
