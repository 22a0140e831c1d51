WITH starts AS (
    SELECT instance_id, line_no, logged_at AS started_at,
        lag(batch_id IGNORE NULLS) OVER in_log AS last_batch,
        lead(batch_id) OVER in_log AS next_batch,
        lag(CASE WHEN kind = 'batch' THEN logged_at END IGNORE NULLS) OVER in_log AS last_batch_at
    FROM {{log_entries}}
    WHERE kind IN ('batch', 'start')
    WINDOW in_log AS (PARTITION BY instance_id ORDER BY line_no)
    QUALIFY kind = 'start'
)
SELECT * EXCLUDE (last_batch_at),
    CASE
        WHEN last_batch IS NULL OR next_batch IS NULL THEN 'unknown'
        WHEN next_batch = last_batch + 1 THEN 'continued'
        WHEN next_batch = last_batch THEN 'replayed'
        WHEN next_batch > last_batch THEN 'jumped'
        ELSE 'reset'
    END AS verdict,
    (date_diff('millisecond', last_batch_at, started_at) * 0.001)::DECIMAL(20, 3) AS down_seconds
FROM starts
