-- The PIN of most orders in each requestor's month.
SELECT
    requestor_id, month_of_order, year_of_order,
    first(pin_code ORDER BY order_count DESC, pin_code NULLS LAST) AS most_used_pin
FROM $value_frequencies
GROUP BY ALL
