-- The members of each ring, found by letting every requestor's id travel along the links.
WITH RECURSIVE links AS (
    SELECT requestor_id, partner_id
    FROM $recognised_events
    WHERE status = 'DeliveryFailed' AND trim(requestor_id, ' ') <> '' AND trim(partner_id, ' ') <> ''
    GROUP BY ALL
    HAVING count(DISTINCT order_id) >= 2
), reached AS (
    SELECT 'partner' AS member_kind, partner_id AS member_id, min(requestor_id) AS origin FROM links GROUP BY partner_id
    UNION
    SELECT next_kind, next_id, origin
    FROM reached
    JOIN (
        SELECT 'partner', partner_id, 'requestor', requestor_id FROM links
        UNION ALL SELECT 'requestor', requestor_id, 'partner', partner_id FROM links
    ) ways (member_kind, member_id, next_kind, next_id) USING (member_kind, member_id)
    WHERE next_kind = 'partner' OR origin <= next_id
)
SELECT
    *,
    count(*) FILTER (member_kind = 'requestor') OVER (PARTITION BY ring_id) AS ring_requestors,
    count(*) FILTER (member_kind = 'partner') OVER (PARTITION BY ring_id) AS ring_partners
FROM (SELECT member_kind, member_id, min(origin) AS ring_id FROM reached GROUP BY ALL)
