-- The five fastest partners of each city and month.
SELECT
    city_name,
    order_month,
    (row_number() OVER (PARTITION BY city_name, order_month ORDER BY mean_minutes, -deliveries, partner_id))::INT
        AS place,
    partner_id,
    deliveries,
    mean_minutes
FROM (
    SELECT city_name, date_trunc('month', pending_at)::DATE AS order_month, partner_id,
        count(*) AS deliveries, sum(seconds) / (60 * count(*)) AS mean_minutes
    FROM $completed_stages
    JOIN pin_areas USING (pin_code)
    WHERE stage_type = 'DELIVER' AND trim(partner_id, ' ') <> ''
    GROUP BY ALL
)
WHERE deliveries >= 5
QUALIFY place <= 5
