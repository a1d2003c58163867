-- The log without the ids of customers who have no event from 21 December 2024 on.
SELECT * REPLACE (
    CASE
        WHEN NOT regexp_matches(requestor_id, '[^ ]') THEN requestor_id
        WHEN max(event_ts) OVER (PARTITION BY lower(trim(requestor_id, ' '))) >= '2024-12-21' THEN requestor_id
    END AS requestor_id
)
FROM delivery_log
