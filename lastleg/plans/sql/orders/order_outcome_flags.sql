-- Whether each order was ever delivered, cancelled or failed.
SELECT requestor_id, order_id, is_delivered, is_cancelled, is_failed FROM $order_facts
