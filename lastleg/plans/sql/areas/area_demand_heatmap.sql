-- Orders and waits per PIN, weekday and hour.
SELECT
    pin_code,
    isodow(pending_at)::INT AS week_day,
    hour(pending_at)::INT AS hour_of_day,
    count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pin_code) AS pin_share,
    avg(date_diff('second', pending_at, accepted_at)) AS mean_wait_seconds
FROM $order_milestones
GROUP BY pin_code, week_day, hour_of_day
