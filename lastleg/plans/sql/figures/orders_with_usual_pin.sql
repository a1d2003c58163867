-- Each order beside the usual PIN of its requestor's month.
SELECT requestor_id, month_of_order, year_of_order, order_id, pin_code, most_used_pin
FROM $order_facts
LEFT JOIN $most_used_pin USING (requestor_id, month_of_order, year_of_order)
