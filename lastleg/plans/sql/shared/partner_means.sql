-- The mean stage times of the partner summary, over the caller's `timed` rows. Halves go up, in whole numbers.
SELECT
    (pin_code, partner_id, month_of_order, year_of_order) AS summary_key,
    max(mean) FILTER (stage_type = 'ACCEPT') AS time_to_accept,
    max(mean) FILTER (stage_type = 'PICKUP') AS time_to_pickup,
    max(mean) FILTER (stage_type = 'DOORSTEP') AS time_to_arrive_at_doorstep,
    max(mean) FILTER (stage_type = 'DELIVER') AS time_to_deliver
FROM (
    SELECT
        pin_code, partner_id, month_of_order, year_of_order, stage_type,
        (((200 * sum(duration_minutes))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2) AS mean
    FROM timed
    GROUP BY ALL
)
GROUP BY pin_code, partner_id, month_of_order, year_of_order
