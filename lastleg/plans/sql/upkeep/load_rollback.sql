-- Both summaries as if the second load had never come.
WITH delivery_log AS (SELECT * EXCLUDE (load_no) FROM $staging_append WHERE load_no IS DISTINCT FROM 2)
SELECT * FROM $both_summaries
