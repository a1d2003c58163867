-- The groups of the partner summary on which the two sets of rules disagree.
SELECT
    coalesce(c.pin_code, d.pin_code) AS pin_code,
    coalesce(c.partner_id, d.partner_id) AS partner_id,
    coalesce(c.month_of_order, d.month_of_order) AS month_of_order,
    coalesce(c.year_of_order, d.year_of_order) AS year_of_order,
    CASE WHEN d.partner_id IS NULL THEN 'coded' WHEN c.partner_id IS NULL THEN 'documented' ELSE 'both' END AS found_in,
    c.total_orders AS coded_orders,
    d.total_orders AS documented_orders,
    c.total_delivered AS coded_delivered,
    d.total_delivered AS documented_delivered,
    c.time_to_deliver AS coded_minutes,
    d.time_to_deliver AS documented_minutes
FROM $delivery_statistics c
FULL JOIN $delivery_statistics_documented d
    ON (c.pin_code, c.partner_id, c.month_of_order, c.year_of_order)
    IS NOT DISTINCT FROM (d.pin_code, d.partner_id, d.month_of_order, d.year_of_order)
WHERE (c.total_orders, c.total_delivered, c.time_to_deliver)
    IS DISTINCT FROM (d.total_orders, d.total_delivered, d.time_to_deliver)
