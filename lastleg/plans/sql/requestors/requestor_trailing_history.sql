-- What each order's requestor did in the 30 days before it.
WITH o AS (SELECT *, placed_at - INTERVAL 30 DAY AS since FROM $placed_orders)
SELECT
    o.requestor_id,
    o.order_id,
    o.placed_at,
    count(*) FILTER (p.placed_at >= o.since) AS prior_orders,
    count(*) FILTER (p.cancelled_at >= o.since AND p.cancelled_at < o.placed_at) AS prior_cancelled,
    count(*) FILTER (p.failed_at >= o.since AND p.failed_at < o.placed_at) AS prior_failed,
    max(p.placed_at) AS previous_order_at
FROM o
LEFT JOIN o p ON p.requestor_id = o.requestor_id AND p.placed_at < o.placed_at
GROUP BY ALL
