-- The requestors and PINs with at least two failed orders.
WITH located AS (
    SELECT
        requestor_id,
        min(pin_code) AS pin_code,
        count(*) FILTER (status = 'DeliveryFailed') > 0 AS has_failed,
        list(partner_id) FILTER (status = 'DeliveryFailed' AND trim(partner_id, ' ') <> '') AS partners
    FROM $recognised_events
    WHERE trim(requestor_id, ' ') <> '' AND order_id IS NOT NULL
    GROUP BY requestor_id, order_id
)
SELECT
    *,
    failed_orders / order_count AS failure_share,
    (sum(failed_orders) OVER pin - failed_orders) / nullif(sum(order_count) OVER pin - order_count, 0)
        AS others_failure_share
FROM (
    SELECT requestor_id, pin_code, count(*) AS order_count, count(*) FILTER (has_failed) AS failed_orders,
        len(list_distinct(flatten(list(partners)))) AS failing_partners
    FROM located
    WHERE pin_code IS NOT NULL
    GROUP BY ALL
)
WINDOW pin AS (PARTITION BY pin_code)
QUALIFY failed_orders >= 2
