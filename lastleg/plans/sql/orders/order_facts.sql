-- One row per named requestor and order, as the coded rules see it.
WITH gathered AS (
    SELECT
        requestor_id,
        order_id,
        min(event_ts) AS placed_at,
        min(pin_code) AS pin_code,
        list(coalesce(status, '')) AS statuses,
        max(partner_id) FILTER (status = 'Delivered' AND regexp_matches(partner_id, '[^ ]')) AS delivering_partner,
        epoch(max(event_ts) FILTER (status = 'Delivered') - min(event_ts) FILTER (status = 'PendingAssignment'))::BIGINT
            AS seconds
    FROM $recognised_events
    WHERE regexp_matches(requestor_id, '[^ ]')
    GROUP BY ALL
)
SELECT
    requestor_id,
    order_id,
    month(placed_at)::INT AS month_of_order,
    year(placed_at)::INT AS year_of_order,
    pin_code,
    list_contains(statuses, 'Delivered')::INT AS is_delivered,
    list_contains(statuses, 'Cancelled')::INT AS is_cancelled,
    list_contains(statuses, 'DeliveryFailed')::INT AS is_failed,
    delivering_partner,
    (sign(seconds) * ((10000 * abs(seconds) + 30) // 60) * 0.0001)::DECIMAL(18, 4) AS minutes_to_deliver
FROM gathered
