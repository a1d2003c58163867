-- Each partner's day, from the number of orders held between each two moments at which it changes.
WITH pieces AS (
    SELECT partner_id, midnight::DATE AS work_day,
        greatest(held_from, midnight) AS piece_from, least(held_to, midnight + INTERVAL 1 DAY) AS piece_to
    FROM (
        SELECT *, unnest(range(date_trunc('day', held_from), held_to, INTERVAL 1 DAY)) AS midnight FROM $partner_holds
    )
), spells AS (
    SELECT
        *,
        date_diff('second', moment, lead(moment) OVER (PARTITION BY partner_id, work_day ORDER BY moment)) AS seconds,
        (
            SELECT count(*)
            FROM pieces p
            WHERE p.partner_id = m.partner_id AND p.work_day = m.work_day AND piece_from <= moment AND moment < piece_to
        ) AS held
    FROM (SELECT DISTINCT partner_id, work_day, unnest([piece_from, piece_to]) AS moment FROM pieces) m
)
SELECT
    partner_id,
    work_day,
    orders_held,
    (sum(seconds) FILTER (held >= 1))::BIGINT AS busy_seconds,
    coalesce(sum(seconds) FILTER (held >= 2), 0)::BIGINT AS stacked_seconds,
    max(held) AS peak_orders
FROM spells
JOIN (SELECT partner_id, work_day, count(*) AS orders_held FROM pieces GROUP BY ALL) USING (partner_id, work_day)
GROUP BY ALL
