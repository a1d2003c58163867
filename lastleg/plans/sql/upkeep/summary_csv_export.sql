-- Each row of the two summaries with merged ids as a CSV line, and whether a fixed-width database can hold it.
WITH delivery_log AS $respelt_log,
fields AS (
    SELECT
        'delivery_statistics' AS table_name,
        [UNPACK(COLUMNS(*)::VARCHAR)] AS texts,
        [2] AS quoted,
        length(partner_id) > 100 OR pin_code NOT BETWEEN -2147483648 AND 2147483647 AS is_unfit
    FROM $delivery_statistics
    UNION ALL
    SELECT
        'requestor_statistics',
        [UNPACK(COLUMNS(*)::VARCHAR)],
        [1, 12],
        length(requestor_id) > 255 OR length(most_frequent_partner_id) > 255
            OR most_used_pin NOT BETWEEN -2147483648 AND 2147483647
    FROM $requestor_statistics
),
escaped AS (
    SELECT * REPLACE (
        [replace(replace(replace(replace(t, '\', '\\'), '"', '""'), chr(13), '\r'), chr(10), '\n')
            FOR t IN texts] AS texts
    )
    FROM fields
)
SELECT
    table_name,
    array_to_string([coalesce(if(place IN quoted, '"' || t || '"', t), '\N') FOR t, place IN texts], ',') AS line_text,
    is_unfit IS NOT TRUE AS exported
FROM escaped
