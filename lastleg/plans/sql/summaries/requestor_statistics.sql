-- The requestor summary under the coded rules.
WITH facts AS $order_facts
SELECT * FROM $requestor_months
