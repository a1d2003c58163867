-- Each event of a partner, once for every stage that it meets, or once on its own.
SELECT order_id, pin_code, partner_id, month_of_order, year_of_order, requestor_id, order_status, event_ts,
    stage_type, duration_minutes
FROM (SELECT *, month(event_ts)::INT AS month_of_order, year(event_ts)::INT AS year_of_order FROM $partner_events)
LEFT JOIN $stage_metrics USING (order_id, pin_code, partner_id, month_of_order, year_of_order)
