-- The Kaplan-Meier curve of the wait for a partner in each city.
WITH minutes AS (
    SELECT
        city_name,
        date_diff('second', pending_at, coalesce(answered_at, last_event_at)) // 60 AS wait_minute,
        count(*) FILTER (answer = 'Accepted') AS accepted,
        count(*) FILTER (answer IS DISTINCT FROM 'Accepted') AS censored
    FROM $order_waits
    JOIN pin_areas USING (pin_code)
    JOIN (SELECT order_id, max(event_ts) AS last_event_at FROM delivery_log GROUP BY ALL) USING (order_id)
    GROUP BY ALL
)
SELECT *, list_product(list(1 - accepted / at_risk) OVER (PARTITION BY city_name ORDER BY wait_minute)) AS still_waiting
FROM (
    SELECT
        city_name,
        wait_minute,
        (sum(accepted + censored) OVER (PARTITION BY city_name ORDER BY wait_minute DESC))::BIGINT AS at_risk,
        accepted,
        censored
    FROM minutes
)
