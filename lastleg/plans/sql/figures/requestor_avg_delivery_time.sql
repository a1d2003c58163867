-- The mean delivery time of the requestor summary.
SELECT requestor_id, month_of_order, year_of_order, avg_time_to_deliver FROM $requestor_statistics
