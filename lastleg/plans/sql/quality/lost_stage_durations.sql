-- The completed stages that meet no event of their partner in the anchor's PIN and month.
SELECT
    s.order_id, s.stage_type, s.partner_id,
    s.seconds AS duration_seconds,
    CASE
        WHEN s.partner_id = '' THEN 'empty_partner'
        WHEN s.pin_code IS NULL THEN 'null_pin'
        WHEN count(e.order_id) = 0 THEN 'other_pin'
        WHEN NOT bool_or(date_trunc('month', e.event_ts) = date_trunc('month', s.pending_at)) THEN 'other_month'
    END AS reason
FROM $completed_stages s
LEFT JOIN $timed_events e ON e.order_id = s.order_id AND e.partner_id = s.partner_id AND e.pin_code = s.pin_code
WHERE s.partner_id IS NOT NULL
GROUP BY s.order_id, s.stage_type, s.partner_id, s.seconds, s.pin_code
HAVING reason IS NOT NULL
