-- The keys of the requestor summary that would be refused: one for each requestor with an undated order.
SELECT requestor_id, NULL::INT AS month_of_order, NULL::INT AS year_of_order,
    1::BIGINT AS row_count, 1::BIGINT AS distinct_rows, true AS has_null
FROM $requestor_key_violations
