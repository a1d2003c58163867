-- The feed without the columns that describe its arrival.
SELECT requestor_id, order_id, partner_id, pin_code, order_status, event_ts FROM delivery_feed
