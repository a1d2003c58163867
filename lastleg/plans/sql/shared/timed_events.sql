-- The events that have both an order and a time.
SELECT * FROM $recognised_events WHERE order_id IS NOT NULL AND event_ts IS NOT NULL
