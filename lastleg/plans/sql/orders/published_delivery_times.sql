-- Each known delivery time beside its published form.
SELECT requestor_id, order_id, minutes_to_deliver, round(minutes_to_deliver, 2)::DECIMAL(17, 2) AS published_minutes
FROM $order_facts
WHERE minutes_to_deliver IS NOT NULL
