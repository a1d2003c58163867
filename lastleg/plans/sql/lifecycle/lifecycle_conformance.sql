-- The steps that break the lifecycle.
WITH s AS $order_steps
SELECT order_id, step_no::INT AS step_no, fault, previous_status, status_name, event_ts
FROM (
    SELECT *, 'bad_start' AS fault FROM s WHERE step_no = 1 AND status_name <> 'PendingAssignment'
    UNION ALL
    SELECT *, 'bad_move' FROM s
    ANTI JOIN allowed_moves ON from_status = previous_status AND to_status = status_name
    WHERE step_no > 1
    UNION ALL
    SELECT *, 'unfinished' FROM s WHERE next_status IS NULL AND NOT is_final
)
