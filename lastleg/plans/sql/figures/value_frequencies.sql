-- The orders of each requestor's month in each PIN.
SELECT requestor_id, month_of_order, year_of_order, pin_code, count(*) AS order_count FROM $order_facts GROUP BY ALL
