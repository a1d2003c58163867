-- The partner summary in its declared columns and types.
SELECT * FROM $delivery_statistics
