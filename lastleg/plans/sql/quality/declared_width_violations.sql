-- The ids that are longer than their column's declared width.
SELECT column_name, id_value, length(id_value)::INT AS id_length, allowed_length, count(*) AS event_rows
FROM (
    SELECT 'partner_id' AS column_name, partner_id AS id_value, 100 AS allowed_length FROM delivery_log
    UNION ALL SELECT 'requestor_id', requestor_id, 255 FROM delivery_log
    UNION ALL SELECT 'order_id', order_id, 255 FROM delivery_log
)
WHERE length(id_value) > allowed_length
GROUP BY ALL
