-- The monthly totals of both summaries after a merged refresh, a plain one, the loads, a withdrawal and an erasure.
SELECT
    run_no, table_name, year_of_order, month_of_order,
    count(*) AS group_count,
    coalesce(sum(order_count), 0)::BIGINT AS order_count,
    coalesce(sum(total_delivered), 0)::BIGINT AS total_delivered,
    coalesce(sum(delivery_minutes), 0)::DECIMAL(20, 2) AS delivery_minutes
FROM (
    SELECT 1 AS run_no, * FROM $merged_id_refresh
    UNION ALL SELECT 2, * FROM $both_summaries
    UNION ALL SELECT 3, * FROM $summary_publication
    UNION ALL SELECT 4, * FROM $load_rollback
    UNION ALL SELECT 5, * FROM (
        WITH delivery_log AS (SELECT * EXCLUDE (load_no) FROM $staging_append WHERE load_no IS DISTINCT FROM 2)
        SELECT * FROM (WITH delivery_log AS $requestor_erasure SELECT * FROM $both_summaries)
    )
)
GROUP BY ALL
