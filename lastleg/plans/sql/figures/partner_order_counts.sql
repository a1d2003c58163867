-- The distinct orders of each partner per PIN and month.
SELECT
    pin_code,
    partner_id,
    month(event_ts)::INT AS month_of_order,
    year(event_ts)::INT AS year_of_order,
    count(DISTINCT order_id)::INT AS total_orders
FROM $partner_events
GROUP BY ALL
