-- The orders that were not answered within ten minutes, once that time has passed.
WITH delivery_log AS $feed_events
SELECT order_id, pin_code, pending_at, pending_at + INTERVAL 10 MINUTE AS due_at
FROM $order_waits
WHERE due_at < (SELECT max(received_at) FROM delivery_feed) AND (answered_at IS NULL OR answered_at > due_at)
