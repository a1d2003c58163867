-- The rows and orders of the three tables once the good exports are in the log.
WITH delivery_log AS (SELECT * FROM delivery_log UNION ALL BY NAME SELECT * FROM $csv_load_staging)
SELECT * FROM $row_counts
