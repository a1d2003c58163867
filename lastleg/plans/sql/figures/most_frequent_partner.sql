-- The deliverer of most orders in each requestor's month.
SELECT
    requestor_id, month_of_order, year_of_order,
    first(delivering_partner ORDER BY order_count DESC, delivering_partner) AS most_frequent_partner_id
FROM (
    SELECT requestor_id, month_of_order, year_of_order, delivering_partner, count(*) AS order_count
    FROM $orders_with_deliverer
    GROUP BY ALL
)
GROUP BY ALL
