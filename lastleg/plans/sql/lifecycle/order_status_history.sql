-- Each order's periods in one status.
SELECT
    order_id,
    (row_number() OVER periods)::INT AS period_no,
    status_name,
    event_ts AS valid_from,
    lead(event_ts) OVER periods AS valid_to,
    coalesce(lead(step_no) OVER periods, all_steps + 1) - step_no AS step_count,
    lead(step_no) OVER periods IS NULL AS is_current
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS all_steps FROM $order_steps)
WHERE status_name IS DISTINCT FROM previous_status
WINDOW periods AS (PARTITION BY order_id ORDER BY step_no)
