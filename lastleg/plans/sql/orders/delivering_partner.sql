-- Who is credited with delivering each order.
SELECT requestor_id, order_id, delivering_partner FROM $order_facts
