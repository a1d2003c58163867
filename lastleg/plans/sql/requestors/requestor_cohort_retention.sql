-- Each cohort of requestors in every month since it began.
WITH active AS (SELECT DISTINCT requestor_id, order_month FROM $placed_orders),
members AS (
    SELECT requestor_id, cohort_month,
        unnest(range(date_diff('month', cohort_month, (SELECT max(order_month) FROM active)) + 1))::INT AS months_since
    FROM (SELECT requestor_id, min(order_month) AS cohort_month FROM active GROUP BY ALL)
)
SELECT
    cohort_month,
    months_since,
    count(*) AS cohort_size,
    count(a.requestor_id) AS active_requestors,
    count(a.requestor_id) FILTER (months_since > 0 AND earlier.requestor_id IS NULL) AS returned_requestors,
    count(a.requestor_id) / count(*) AS retention
FROM members m
LEFT JOIN active a ON a.requestor_id = m.requestor_id AND a.order_month = cohort_month + to_months(months_since)
LEFT JOIN active earlier
    ON earlier.requestor_id = m.requestor_id AND earlier.order_month = cohort_month + to_months(months_since - 1)
GROUP BY ALL
