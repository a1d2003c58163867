-- The orders in each open status at the end of each day, looked up in their history.
WITH periods AS $order_status_history,
days AS (
    SELECT unnest(generate_series(min(valid_from)::DATE, max(valid_from)::DATE, INTERVAL 1 DAY))::DATE AS closing_day
    FROM periods
)
SELECT closing_day, status_name, count(*) AS open_orders
FROM days
JOIN periods ON valid_from::DATE <= closing_day AND closing_day < coalesce(valid_to::DATE, 'infinity')
SEMI JOIN (FROM status_catalog WHERE NOT is_final) USING (status_name)
GROUP BY ALL
