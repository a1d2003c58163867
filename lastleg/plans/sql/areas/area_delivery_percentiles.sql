-- Exact quantiles of the delivery time per PIN and month.
SELECT
    pin_code,
    date_trunc('month', pending_at)::DATE AS order_month,
    count(*) AS deliveries,
    list(seconds ORDER BY seconds)[(50 * count(*) + 99) // 100] AS p50_seconds,
    list(seconds ORDER BY seconds)[(90 * count(*) + 99) // 100] AS p90_seconds,
    list(seconds ORDER BY seconds)[(99 * count(*) + 99) // 100] AS p99_seconds,
    count(*) FILTER (seconds > 45 * 60) AS late_deliveries
FROM $completed_stages
WHERE stage_type = 'DELIVER'
GROUP BY ALL
