-- Every uploaded line but the headers, with its six typed values and the reason why it is bad, if it is.
WITH split AS (
    SELECT
        *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS is_well_quoted,
        [
            nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '\N')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ] AS fields
    FROM upload_lines
    WHERE line_no <> 1
)
SELECT
    file_name,
    line_no,
    line_text,
    fields[1] AS requestor_id,
    fields[2] AS order_id,
    fields[3] AS partner_id,
    try_cast(fields[4] AS INT)::BIGINT AS pin_code,
    fields[5] AS order_status,
    try_strptime(fields[6], '%Y-%m-%d %H:%M:%S') AS event_ts,
    CASE
        WHEN NOT is_well_quoted THEN 'quoting'
        WHEN len(fields) <> 6 THEN 'field_count'
        WHEN fields[4] IS NOT NULL AND (pin_code IS NULL OR NOT regexp_full_match(fields[4], '[+-]?[0-9]+'))
            THEN 'pin_code'
        WHEN fields[6] IS DISTINCT FROM strftime(event_ts, '%Y-%m-%d %H:%M:%S') THEN 'event_ts'
    END AS reason
FROM split
