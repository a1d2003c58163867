-- Each anchor, with the acceptance or cancellation that ends the wait for a partner, if there is one.
SELECT a.*, e.event_ts AS answered_at, e.status AS answer
FROM $order_anchor a
LEFT JOIN $timed_events e
    ON e.order_id = a.order_id AND e.event_ts >= a.pending_at AND e.status IN ('Accepted', 'Cancelled')
QUALIFY row_number() OVER (PARTITION BY a.order_id ORDER BY e.event_ts, e.status) = 1
