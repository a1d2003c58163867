-- The minutes of each completed stage that has a partner.
SELECT
    order_id,
    pin_code,
    partner_id,
    month(pending_at)::INT AS month_of_order,
    year(pending_at)::INT AS year_of_order,
    stage_type,
    ((100 * seconds + 30) // 60 * 0.01)::DECIMAL(10, 2) AS duration_minutes
FROM $completed_stages
WHERE partner_id IS NOT NULL
