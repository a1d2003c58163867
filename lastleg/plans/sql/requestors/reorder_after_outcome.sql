-- How soon the requestors of closed orders placed their next one.
WITH closings AS (
    SELECT requestor_id, event_ts AS closed_at, status AS outcome
    FROM $timed_events
    WHERE trim(requestor_id, ' ') <> '' AND status IN ('Delivered', 'Returned', 'Cancelled')
    QUALIFY row_number() OVER (
        PARTITION BY requestor_id, order_id
        ORDER BY event_ts, list_position(['Delivered', 'Returned', 'Cancelled'], status)
    ) = 1
), gaps AS (
    SELECT c.*, date_diff('second', closed_at, placed_at) AS gap
    FROM closings c
    ASOF LEFT JOIN $placed_orders o ON c.requestor_id = o.requestor_id AND c.closed_at < o.placed_at
)
SELECT
    date_trunc('month', closed_at)::DATE AS close_month,
    outcome,
    count(*) AS closed_orders,
    count(*) FILTER (gap <= 3600) AS within_hour,
    count(*) FILTER (gap <= 604800) AS within_week,
    count(*) - count(gap) AS no_reorder,
    avg(gap) / 3600 AS mean_gap_hours
FROM gaps
GROUP BY ALL
