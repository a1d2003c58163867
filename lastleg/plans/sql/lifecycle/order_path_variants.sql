-- The distinct paths of statuses, commonest first.
SELECT
    status_path,
    row_number() OVER (ORDER BY -count(*), status_path) AS path_rank,
    count(*) AS order_count,
    count(*) / sum(count(*)) OVER () AS order_share,
    avg(seconds) AS mean_seconds
FROM (
    SELECT
        string_agg(status_name, '>' ORDER BY step_no) FILTER (status_name IS DISTINCT FROM previous_status)
            AS status_path,
        date_diff('second', min(event_ts), max(event_ts)) AS seconds
    FROM $order_steps
    GROUP BY order_id
)
GROUP BY status_path
