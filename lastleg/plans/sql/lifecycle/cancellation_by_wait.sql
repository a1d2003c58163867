-- Cancellations per month and band of waiting time.
SELECT
    date_trunc('month', pending_at)::DATE AS order_month,
    list_max([band FOR band IN [0, 2, 5, 10, 20, 30] IF 60 * band <= date_diff('second', pending_at, answered_at)])
        AS wait_from_minutes,
    count(*) AS order_count,
    count(*) FILTER (answer = 'Cancelled') AS cancelled_waiting,
    count(*) FILTER (answer = 'Accepted' AND last_cancelled_at >= answered_at) AS cancelled_later,
    count(*) FILTER (last_cancelled_at >= answered_at) / count(*) AS cancel_share
FROM $order_waits
LEFT JOIN (
    SELECT order_id, max(event_ts) AS last_cancelled_at FROM $timed_events WHERE status = 'Cancelled' GROUP BY ALL
) USING (order_id)
WHERE answered_at IS NOT NULL
GROUP BY ALL
