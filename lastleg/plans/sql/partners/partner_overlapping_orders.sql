-- The pairs of orders that one partner held together.
WITH holds AS $partner_holds
SELECT
    a.partner_id,
    a.order_id AS order_a,
    b.order_id AS order_b,
    greatest(a.held_from, b.held_from) AS overlap_start,
    date_diff('second', overlap_start, least(a.held_to, b.held_to)) AS overlap_seconds
FROM holds a
JOIN holds b ON a.partner_id = b.partner_id AND a.order_id < b.order_id
WHERE a.held_from < b.held_to AND b.held_from < a.held_to
