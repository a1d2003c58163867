-- What each event says about the outcome of its order.
SELECT
    order_id,
    event_ts,
    (status IS NOT DISTINCT FROM 'Delivered')::INT AS is_delivered,
    (status IS NOT DISTINCT FROM 'Cancelled')::INT AS is_cancelled,
    (status IS NOT DISTINCT FROM 'DeliveryFailed')::INT AS is_failed,
    if(status = 'Delivered' AND regexp_matches(partner_id, '[^ ]'), partner_id, NULL) AS delivering_partner
FROM $recognised_events
