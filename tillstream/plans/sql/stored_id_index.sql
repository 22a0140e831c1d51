WITH offered AS (
    SELECT DISTINCT batch_id, row_no, event_id,
        event_id IN (SELECT lower(event_id) FROM user_events) AS was_stored
    FROM {{screened_batches}}
    WHERE reason IS NULL
)
SELECT batch_id, row_no, event_id,
    CASE WHEN NOT was_stored THEN min(batch_id) OVER (PARTITION BY event_id) END AS first_batch_id
FROM offered
QUALIFY was_stored OR row_number() OVER (PARTITION BY event_id ORDER BY batch_id, row_no) > 1
