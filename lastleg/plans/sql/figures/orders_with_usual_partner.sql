-- Each order beside the usual deliverer of its requestor's month.
SELECT requestor_id, month_of_order, year_of_order, order_id, delivering_partner, most_frequent_partner_id
FROM $order_facts
LEFT JOIN $most_frequent_partner USING (requestor_id, month_of_order, year_of_order)
