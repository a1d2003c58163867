-- Each partner's runs of events that are at most an hour apart.
WITH delivery_log AS $feed_events,
marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY partner_id ORDER BY event_ts) + INTERVAL 60 MINUTE AS is_break
    FROM $recognised_events
    WHERE event_ts IS NOT NULL AND trim(partner_id, ' ') <> ''
)
SELECT
    partner_id,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (status = 'Delivered') AS delivered_orders
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY partner_id ORDER BY event_ts) AS session_no FROM marked)
GROUP BY partner_id, session_no
