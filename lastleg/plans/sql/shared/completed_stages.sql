-- One row per order and completed stage, whoever completed it.
WITH m AS $order_milestones
SELECT order_id, pin_code, pending_at, stage_type, partner_id, date_diff('second', started_at, ended_at) AS seconds
FROM (
    SELECT *, 'ACCEPT' AS stage_type, accepted_by AS partner_id, pending_at AS started_at, accepted_at AS ended_at
    FROM m
    UNION ALL SELECT *, 'PICKUP', picked_up_by, accepted_at, picked_up_at FROM m
    UNION ALL SELECT *, 'DOORSTEP', doorstep_by, picked_up_at, doorstep_at FROM m
    UNION ALL SELECT *, 'DELIVER', delivered_by, pending_at, delivered_at FROM m
)
WHERE ended_at IS NOT NULL
