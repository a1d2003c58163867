-- Whether each arrival is a replay or new.
SELECT
    arrival_id,
    load_no,
    CASE
        WHEN EXISTS (
            FROM delivery_log l
            WHERE (l.requestor_id, l.order_id, l.partner_id, l.pin_code, l.order_status, l.event_ts)
                IS NOT DISTINCT FROM (f.requestor_id, f.order_id, f.partner_id, f.pin_code, f.order_status, f.event_ts)
        ) THEN 'in_log'
        WHEN row_number() OVER copies > 1 THEN 'repeat'
        WHEN order_id IS NULL THEN 'no_order'
        WHEN order_id IN (SELECT order_id FROM delivery_log) THEN 'known_order'
        ELSE 'new_order'
    END AS verdict
FROM delivery_feed f
WINDOW copies AS (
    PARTITION BY requestor_id, order_id, partner_id, pin_code, order_status, event_ts ORDER BY received_at, arrival_id
)
