-- One row per named requestor and order that has a time.
SELECT
    requestor_id,
    order_id,
    min(event_ts) AS placed_at,
    date_trunc('month', min(event_ts))::DATE AS order_month,
    min(pin_code) AS pin_code,
    coalesce(list(DISTINCT status) FILTER (status IS NOT NULL), []) AS statuses,
    min(event_ts) FILTER (status = 'Cancelled') AS cancelled_at,
    min(event_ts) FILTER (status = 'DeliveryFailed') AS failed_at
FROM $recognised_events
WHERE trim(requestor_id, ' ') <> '' AND order_id IS NOT NULL
GROUP BY requestor_id, order_id
HAVING min(event_ts) IS NOT NULL
