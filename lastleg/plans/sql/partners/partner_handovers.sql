-- Neighbouring acceptances of an order by different partners.
WITH e AS (SELECT * FROM $timed_events WHERE trim(partner_id, ' ') <> ''),
neighbours AS (
    SELECT
        order_id,
        lag(partner_id) OVER acceptances AS from_partner_id,
        partner_id AS to_partner_id,
        lag(event_ts) OVER acceptances AS taken_at,
        event_ts AS handed_at
    FROM (SELECT DISTINCT order_id, event_ts, partner_id FROM e WHERE status = 'Accepted')
    WINDOW acceptances AS (PARTITION BY order_id ORDER BY event_ts, partner_id)
)
SELECT
    order_id,
    (row_number() OVER (PARTITION BY order_id ORDER BY handed_at, to_partner_id))::INT AS handover_no,
    from_partner_id,
    to_partner_id,
    (
        SELECT min(event_ts)
        FROM e
        WHERE e.order_id = n.order_id AND e.partner_id = n.from_partner_id AND e.status = 'Dropped'
            AND e.event_ts BETWEEN n.taken_at AND n.handed_at
    ) AS dropped_at,
    handed_at,
    date_diff('second', taken_at, handed_at) AS seconds_lost
FROM neighbours n
WHERE from_partner_id <> to_partner_id
