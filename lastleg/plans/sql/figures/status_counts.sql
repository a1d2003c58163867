-- The status totals of the partner summary.
SELECT * EXCLUDE (total_orders, time_to_accept, time_to_pickup, time_to_arrive_at_doorstep, time_to_deliver)
FROM $delivery_statistics
