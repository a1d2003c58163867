-- The orders that the two summaries time differently.
SELECT requestor_id, order_id, date_diff('second', pending_at, delivered_at) AS partner_seconds, requestor_seconds
FROM (
    SELECT
        requestor_id,
        order_id,
        epoch(max(event_ts) FILTER (status = 'Delivered') - min(event_ts) FILTER (status = 'PendingAssignment'))::BIGINT
            AS requestor_seconds
    FROM $timed_events
    WHERE trim(requestor_id, ' ') <> ''
    GROUP BY ALL
)
LEFT JOIN $order_milestones USING (order_id)
WHERE partner_seconds IS DISTINCT FROM requestor_seconds
