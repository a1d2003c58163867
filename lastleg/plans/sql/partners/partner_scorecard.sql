-- Each partner's jobs and mishaps per month.
WITH months AS (
    SELECT
        partner_id,
        job_month,
        count(*) AS jobs,
        count(*) FILTER (list_contains(statuses, 'Delivered')) AS delivered,
        count(*) FILTER (list_contains(statuses, 'Dropped')) AS dropped,
        count(*) FILTER (list_contains(statuses, 'DelayedatPickup')) AS delayed,
        count(*) FILTER (list_contains(statuses, 'DeliveryFailed')) AS failed
    FROM (
        SELECT partner_id, date_trunc('month', min(event_ts))::DATE AS job_month, list(status) AS statuses
        FROM $timed_events
        WHERE trim(partner_id, ' ') <> ''
        GROUP BY partner_id, order_id
    )
    GROUP BY ALL
)
SELECT
    m.*,
    m.dropped / m.jobs AS drop_rate,
    (rank() OVER (PARTITION BY m.job_month ORDER BY m.dropped / m.jobs) - 1) / count(*) OVER (PARTITION BY m.job_month)
        AS drop_standing,
    m.jobs - coalesce(earlier.jobs, 0) AS jobs_change
FROM months m
LEFT JOIN months earlier ON earlier.partner_id = m.partner_id AND earlier.job_month = m.job_month - INTERVAL 1 MONTH
