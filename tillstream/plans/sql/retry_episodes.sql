WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY line_no) AS entry_no
    FROM {{log_entries}}
    WHERE kind IS NOT NULL
)
SELECT instance_id, line_no, logged_at AS started_at,
    CASE coalesce(lead(kind) OVER in_log, 'none')
        WHEN 'none' THEN 'open'
        WHEN 'batch' THEN 'recovered'
        WHEN 'give_up' THEN 'failed'
        ELSE 'interrupted'
    END AS outcome,
    coalesce(lead(entry_no) OVER in_log, last_entry_no + 1) - entry_no AS warnings,
    (date_diff('millisecond', logged_at, lead(logged_at) OVER in_log) * 0.001)::DECIMAL(20, 3)
        AS duration_seconds
FROM (SELECT *, max(entry_no) OVER (PARTITION BY instance_id) AS last_entry_no FROM entries)
WHERE kind <> 'warning'
WINDOW in_log AS (PARTITION BY instance_id ORDER BY line_no)
QUALIFY kind = 'first_warning'
