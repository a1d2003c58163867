-- One row per column of the log.
WITH texts AS (
    SELECT unnest(['requestor_id', 'order_id', 'partner_id', 'order_status']) AS column_name,
        unnest([requestor_id, order_id, partner_id, order_status]) AS content
    FROM delivery_log
)
SELECT
    names.column_name,
    'string' AS data_type,
    count(texts.column_name) AS row_count,
    count(texts.column_name) - count(content) AS null_count,
    count(*) FILTER (regexp_full_match(content, ' *')) AS blank_count,
    count(DISTINCT content) AS distinct_count,
    min(content) AS min_value,
    max(content) AS max_value,
    max(length(content))::INT AS max_length
FROM (SELECT unnest(['requestor_id', 'order_id', 'partner_id', 'order_status']) AS column_name) names
LEFT JOIN texts ON texts.column_name = names.column_name
GROUP BY names.column_name
UNION ALL
SELECT 'pin_code', 'bigint', count(*), count(*) - count(pin_code), 0, count(DISTINCT pin_code),
    min(pin_code)::VARCHAR, max(pin_code)::VARCHAR, NULL
FROM delivery_log
UNION ALL
SELECT 'event_ts', 'timestamp_ntz', count(*), count(*) - count(event_ts), 0, count(DISTINCT event_ts),
    min(event_ts)::VARCHAR, max(event_ts)::VARCHAR, NULL
FROM delivery_log
