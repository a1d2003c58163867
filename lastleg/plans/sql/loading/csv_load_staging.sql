-- The events of the exports that have no bad line.
SELECT requestor_id, order_id, partner_id, pin_code, order_status, event_ts
FROM $checked_lines
QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
