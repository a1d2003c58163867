-- The orders that a named partner delivered.
SELECT * FROM $order_facts WHERE delivering_partner IS NOT NULL
