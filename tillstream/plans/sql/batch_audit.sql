WITH sizes AS (
    SELECT batch_id,
        count(DISTINCT row_no) FILTER (reason IS NULL) AS processed,
        count(DISTINCT row_no) FILTER (reason IS NOT NULL) AS quarantined
    FROM {{screened_batches}}
    GROUP BY batch_id
), additions AS (
    SELECT batch_id, count(*) AS added
    FROM {{batch_winners}}
    WHERE event_id NOT IN (SELECT lower(event_id) FROM user_events)
    GROUP BY batch_id
)
SELECT batch_id, processed, coalesce(added, 0) AS inserted, processed - inserted
    AS duplicates_skipped,
    quarantined
FROM sizes
LEFT JOIN additions USING (batch_id)
