-- Every event's month and year.
SELECT order_id, event_ts, month(event_ts)::INT AS month_of_order, year(event_ts)::INT AS year_of_order
FROM delivery_log
