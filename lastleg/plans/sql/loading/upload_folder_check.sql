-- A verdict on each export, with its bad lines, the export that it repeats and the records already in the log.
WITH lines AS (
    SELECT
        *,
        reason IS NULL AND EXISTS (
            SELECT 1 FROM delivery_log l
            WHERE (l.requestor_id, l.order_id, l.partner_id, l.pin_code, l.order_status, l.event_ts)
                IS NOT DISTINCT FROM (c.requestor_id, c.order_id, c.partner_id, c.pin_code, c.order_status, c.event_ts)
        ) AS is_known
    FROM $checked_lines c
)
SELECT
    file_name,
    CASE
        WHEN count(line_no) = 0 THEN 'empty'
        WHEN count(reason) > 0 THEN 'refused'
        WHEN same_as IS NOT NULL THEN 'duplicate'
        ELSE 'ready'
    END AS verdict,
    count(line_no) AS record_lines,
    count(reason) AS bad_lines,
    min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
    arg_min(reason, line_no) AS first_reason,
    same_as AS original_name,
    count(*) FILTER (is_known) AS known_lines
FROM (SELECT DISTINCT file_name FROM upload_lines)
LEFT JOIN lines USING (file_name)
LEFT JOIN $duplicate_uploads USING (file_name)
GROUP BY file_name, same_as
