-- The orders that reach each normal step in sequence.
WITH RECURSIVE e AS (
    SELECT order_id, event_ts, list_position([
        'PendingAssignment', 'Accepted', 'HeadingforPickup', 'ArrivedatPickup', 'PickedUp', 'OutforDelivery',
        'ArrivedatDoorStep', 'Delivered'
    ], status) AS step_no
    FROM $timed_events
), anchors AS $order_anchor,
progress AS (
    SELECT order_id, 1 AS step_no, pending_at AS reached_at, NULL::BIGINT AS seconds FROM anchors
    UNION ALL
    SELECT p.order_id, p.step_no + 1, min(e.event_ts), date_diff('second', p.reached_at, min(e.event_ts))
    FROM progress p
    JOIN e ON e.order_id = p.order_id AND e.step_no = p.step_no + 1 AND e.event_ts >= p.reached_at
    GROUP BY p.order_id, p.step_no, p.reached_at
), counts AS (
    SELECT pin_code, date_trunc('month', pending_at)::DATE AS order_month, step_no,
        count(reached_at) AS reached, avg(seconds) AS mean_seconds
    FROM (SELECT *, unnest(range(1, 9))::INT AS step_no FROM anchors)
    LEFT JOIN progress USING (order_id, step_no)
    GROUP BY ALL
)
SELECT
    pin_code, order_month, step_no, reached,
    reached / nullif(lag(reached) OVER (PARTITION BY pin_code, order_month ORDER BY step_no), 0) AS conversion,
    mean_seconds
FROM counts
