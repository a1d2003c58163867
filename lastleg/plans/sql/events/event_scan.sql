-- The log's six columns.
SELECT requestor_id, order_id, partner_id, pin_code, order_status, event_ts FROM delivery_log
