-- The entries of the job logs, each once, with their kind and the numbers of batch messages.
WITH entries AS (
    SELECT DISTINCT instance_id, line_no,
        try_strptime(left(log_line, 23), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
        regexp_extract(
            log_line, '(?s)^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - [^ ]+ - [^ ]+ - (.*)', 1
        ) AS message
    FROM job_logs
), matched AS (
    SELECT *,
        regexp_extract(
            message,
            '^Batch (\d+): Processed (\d+) records, inserted (\d+) in (\d+\.\d\d)s$',
            ['id', 'processed', 'inserted', 'seconds']
        ) AS batch
    FROM entries
    WHERE logged_at IS NOT NULL
)
SELECT instance_id, line_no, logged_at,
    CASE
        WHEN batch.id <> '' THEN 'batch'
        WHEN message = 'Streaming query started successfully' THEN 'start'
        WHEN starts_with(message, 'Database operation failed (attempt 1/3)') THEN 'first_warning'
        WHEN regexp_matches(message, '^Database operation failed \(attempt \d+/3\)') THEN 'warning'
        WHEN starts_with(message, 'Database operation failed after') THEN 'give_up'
    END AS kind,
    try_cast(batch.id AS BIGINT) AS batch_id,
    try_cast(batch.processed AS BIGINT) AS processed,
    try_cast(batch.inserted AS BIGINT) AS inserted,
    try_cast(batch.seconds AS DECIMAL(20, 2)) AS seconds
FROM matched
