-- The log with every id in the commonest of its spellings.
WITH spellings AS (
    SELECT name, spelling, first(spelling) OVER alike AS kept
    FROM (UNPIVOT delivery_log ON requestor_id, order_id, partner_id INTO NAME name VALUE spelling)
    WHERE regexp_matches(spelling, '[^ ]')
    GROUP BY name, spelling
    WINDOW alike AS (PARTITION BY name, lower(strip_accents(spelling)) ORDER BY count(*) DESC, spelling)
)
SELECT
    coalesce(r.kept, requestor_id) AS requestor_id,
    coalesce(o.kept, order_id) AS order_id,
    coalesce(p.kept, partner_id) AS partner_id,
    pin_code, order_status, event_ts
FROM delivery_log
LEFT JOIN spellings r ON r.name = 'requestor_id' AND r.spelling = requestor_id
LEFT JOIN spellings o ON o.name = 'order_id' AND o.spelling = order_id
LEFT JOIN spellings p ON p.name = 'partner_id' AND p.spelling = partner_id
