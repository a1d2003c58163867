-- The periods from a partner's first event on an order to their last.
SELECT partner_id, order_id, min(event_ts) AS held_from, max(event_ts) AS held_to
FROM $timed_events
WHERE trim(partner_id, ' ') <> ''
GROUP BY partner_id, order_id
HAVING min(event_ts) < max(event_ts)
