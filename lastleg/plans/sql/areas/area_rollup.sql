-- Monthly orders and outcomes at four levels of area.
SELECT
    order_month,
    CASE grouping(city_name, zone_name, pin_code) WHEN 0 THEN 'pin' WHEN 1 THEN 'zone' WHEN 3 THEN 'city' ELSE 'all' END
        AS area_level,
    city_name,
    zone_name,
    pin_code,
    count(*) AS order_count,
    count(DISTINCT requestor_id) AS requestors,
    count(*) FILTER (list_contains(statuses, 'Delivered')) AS delivered,
    count(*) FILTER (list_contains(statuses, 'Cancelled')) AS cancelled,
    count(*) FILTER (list_contains(statuses, 'DeliveryFailed')) AS failed
FROM $placed_orders
LEFT JOIN pin_areas USING (pin_code)
GROUP BY order_month, ROLLUP (city_name, zone_name, pin_code)
