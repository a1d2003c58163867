-- The deliveries more than five median absolute deviations above the median of their PIN.
SELECT *, quantile_disc(abs(delivery_seconds - median_seconds), 0.5) OVER (PARTITION BY pin_code) AS mad_seconds
FROM (
    SELECT order_id, pin_code, seconds AS delivery_seconds,
        quantile_disc(seconds, 0.5) OVER (PARTITION BY pin_code) AS median_seconds
    FROM $completed_stages
    WHERE stage_type = 'DELIVER' AND pin_code IS NOT NULL
)
QUALIFY count(*) OVER (PARTITION BY pin_code) >= 10 AND delivery_seconds > median_seconds + 5 * mad_seconds
