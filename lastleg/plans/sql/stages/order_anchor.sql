-- The first time that each order was pending, and where.
SELECT order_id, pin_code, event_ts AS pending_at
FROM $timed_events
WHERE status = 'PendingAssignment'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, partner_id NULLS FIRST, pin_code NULLS FIRST) = 1
