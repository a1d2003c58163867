-- The number of events by which of their ids are filled in.
SELECT
    coalesce(regexp_matches(requestor_id, '[^ ]'), false) AS has_requestor_id,
    coalesce(regexp_matches(order_id, '[^ ]'), false) AS has_order_id,
    coalesce(regexp_matches(partner_id, '[^ ]'), false) AS has_partner_id,
    count(*) AS event_rows
FROM delivery_log
GROUP BY ALL
