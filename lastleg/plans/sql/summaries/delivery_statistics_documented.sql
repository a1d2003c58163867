-- The partner summary under the documented rules: every event and stage once, where its order was anchored.
WITH counted AS (
    SELECT
        e.order_id,
        e.partner_id,
        e.status,
        if(a.order_id IS NULL, e.pin_code, a.pin_code) AS pin_code,
        coalesce(a.pending_at, f.first_ts, e.event_ts) AS dated_at,
        month(dated_at)::INT AS month_of_order,
        year(dated_at)::INT AS year_of_order
    FROM $recognised_events e
    LEFT JOIN $order_anchor a ON a.order_id = e.order_id
    LEFT JOIN (SELECT order_id, min(event_ts) AS first_ts FROM delivery_log GROUP BY ALL) f ON f.order_id = e.order_id
    WHERE length(e.partner_id) > 0
), timed AS $stage_metrics
SELECT * EXCLUDE (summary_key)
FROM $partner_totals
LEFT JOIN $partner_means ON summary_key IS NOT DISTINCT FROM (pin_code, partner_id, month_of_order, year_of_order)
