-- Each distinct event of the log and the feed, with known statuses respelt.
SELECT
    requestor_id, order_id, partner_id, pin_code,
    coalesce(c.status_name, e.order_status) AS order_status,
    event_ts,
    count(*) AS copies,
    date_trunc('month', event_ts)::DATE AS event_month
FROM $log_and_feed e
LEFT JOIN status_catalog c ON lower(strip_accents(e.order_status)) = lower(c.status_name)
GROUP BY ALL
