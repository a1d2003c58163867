-- The ids that differ from a commoner one only in case or in spaces at the ends.
SELECT
    *,
    first(id_value) OVER spellings AS usual_value,
    first(event_rows) OVER spellings AS usual_rows
FROM (
    SELECT column_name, id_value, count(*) AS event_rows
    FROM (UNPIVOT delivery_log ON requestor_id, order_id, partner_id INTO NAME column_name VALUE id_value)
    WHERE regexp_matches(id_value, '[^ ]')
    GROUP BY ALL
)
WINDOW spellings AS (PARTITION BY column_name, lower(trim(id_value, ' ')) ORDER BY event_rows DESC, id_value)
QUALIFY id_value <> usual_value
