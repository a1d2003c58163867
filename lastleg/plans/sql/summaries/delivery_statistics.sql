-- The partner summary under the coded rules, which count pairs of an event and a stage.
WITH counted AS (WITH delivery_log AS $events_with_stages SELECT * FROM $recognised_events),
timed AS (SELECT * FROM counted WHERE stage_type IS NOT NULL),
with_status AS (
    SELECT DISTINCT (pin_code, partner_id, month_of_order, year_of_order) AS stated_key, 1 AS one
    FROM counted
    WHERE order_status IS NOT NULL
), totals AS (
    SELECT
        pin_code, partner_id, month_of_order, year_of_order, total_orders,
        one * COLUMNS(lambda name: name LIKE 'total_%' AND name <> 'total_orders') AS "\0"
    FROM $partner_totals
    LEFT JOIN with_status ON stated_key IS NOT DISTINCT FROM (pin_code, partner_id, month_of_order, year_of_order)
)
SELECT * EXCLUDE (summary_key)
FROM totals
LEFT JOIN $partner_means ON summary_key IS NOT DISTINCT FROM (pin_code, partner_id, month_of_order, year_of_order)
