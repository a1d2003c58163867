-- March 2025 from all events, and every other month from the log alone.
SELECT * FROM $delivery_statistics WHERE year_of_order IS DISTINCT FROM 2025 OR month_of_order <> 3
UNION ALL
SELECT * FROM $delivery_statistics_upsert WHERE year_of_order = 2025 AND month_of_order = 3
