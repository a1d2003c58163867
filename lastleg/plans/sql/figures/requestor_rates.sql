-- The percentages of the requestor summary.
SELECT requestor_id, month_of_order, year_of_order, cancellation_rate, failure_rate FROM $requestor_statistics
