-- Each order's milestones, each found by an as-of join from its gate.
WITH moments AS (
    SELECT order_id, status, event_ts, first(partner_id ORDER BY partner_id NULLS FIRST) AS partner_id
    FROM $timed_events
    GROUP BY ALL
)
SELECT
    o.order_id, o.pin_code, o.pending_at,
    a.event_ts AS accepted_at, a.partner_id AS accepted_by,
    p.event_ts AS picked_up_at, p.partner_id AS picked_up_by,
    s.event_ts AS doorstep_at, s.partner_id AS doorstep_by,
    d.event_ts AS delivered_at, d.partner_id AS delivered_by
FROM $order_anchor o
ASOF LEFT JOIN (FROM moments WHERE status = 'Accepted') a ON o.order_id = a.order_id AND o.pending_at <= a.event_ts
ASOF LEFT JOIN (FROM moments WHERE status = 'PickedUp') p ON o.order_id = p.order_id AND a.event_ts <= p.event_ts
ASOF LEFT JOIN (FROM moments WHERE status = 'ArrivedatDoorStep') s
    ON o.order_id = s.order_id AND p.event_ts <= s.event_ts
ASOF LEFT JOIN (FROM moments WHERE status = 'Delivered') d ON o.order_id = d.order_id AND o.pending_at <= d.event_ts
