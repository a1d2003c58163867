-- How often and how fast orders move from one status to another.
SELECT
    status_name AS from_status,
    next_status AS to_status,
    count(*) AS moves,
    count(DISTINCT order_id) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY status_name) AS move_share,
    avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    max(seconds) AS max_seconds
FROM (SELECT *, date_diff('second', event_ts, next_ts) AS seconds FROM $order_steps)
WHERE next_status IS NOT NULL
GROUP BY status_name, next_status
