-- Arrivals per day and band of lag.
WITH lagged AS (
    SELECT
        received_at::DATE AS received_on,
        date_diff('second', event_ts, received_at) AS lag_seconds,
        EXISTS (
            FROM delivery_feed o
            WHERE o.order_id = f.order_id AND o.received_at < f.received_at AND o.event_ts > f.event_ts
        ) AS is_overtaken
    FROM delivery_feed f
)
SELECT
    received_on,
    CASE
        WHEN lag_seconds IS NULL THEN 'undated'
        WHEN lag_seconds < 0 THEN 'early'
        WHEN lag_seconds <= 60 THEN 'minute'
        WHEN lag_seconds <= 3600 THEN 'hour'
        WHEN lag_seconds <= 86400 THEN 'day'
        ELSE 'longer'
    END AS lag_band,
    count(*) AS event_rows,
    count(*) FILTER (is_overtaken) AS overtaken_rows,
    max(lag_seconds) AS max_lag_seconds
FROM lagged
GROUP BY ALL
