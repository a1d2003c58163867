-- The orders whose events contradict each other.
SELECT * FROM (
    SELECT
        order_id,
        count(pending_at) = 0 AS no_anchor,
        count(*) FILTER (event_ts < pending_at) > 0 AS before_anchor,
        bool_or(event_ts IS NULL) AS has_undated,
        count(DISTINCT requestor_id) FILTER (trim(requestor_id, ' ') <> '') > 1 AS many_requestors,
        count(DISTINCT e.pin_code) > 1 AS many_pins,
        count(DISTINCT partner_id) FILTER (status = 'Delivered' AND trim(partner_id, ' ') <> '') > 1 AS many_deliverers,
        count(DISTINCT date_trunc('month', event_ts)) > 1 AS crosses_month,
        count(*) FILTER (status = 'Delivered') > 0 AND count(*) FILTER (status IN ('Cancelled', 'Returned')) > 0
            AS mixed_outcome
    FROM $recognised_events e
    LEFT JOIN $order_anchor USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
WHERE no_anchor OR before_anchor OR has_undated OR many_requestors OR many_pins OR many_deliverers OR crosses_month
    OR mixed_outcome
