-- The month and PIN of each order.
SELECT requestor_id, order_id, month_of_order, year_of_order, pin_code FROM $order_facts
