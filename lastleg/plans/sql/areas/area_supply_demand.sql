-- New orders against active partners per zone and hour.
SELECT
    city_name,
    zone_name,
    date_trunc('hour', event_ts) AS hour_start,
    count(order_id) AS new_orders,
    count(DISTINCT partner_id) AS active_partners,
    new_orders / nullif(active_partners, 0) AS orders_per_partner
FROM (
    SELECT pin_code, pending_at AS event_ts, order_id FROM $order_anchor
    UNION ALL BY NAME
    SELECT pin_code, event_ts, partner_id FROM $timed_events WHERE trim(partner_id, ' ') <> ''
)
JOIN pin_areas USING (pin_code)
GROUP BY city_name, zone_name, hour_start
