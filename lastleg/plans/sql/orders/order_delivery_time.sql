-- Each order's minutes from first pending to last delivered.
SELECT requestor_id, order_id, minutes_to_deliver FROM $order_facts
