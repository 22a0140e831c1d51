-- The landed records, screened, and whether each is the first valid one with its id or is stored.
WITH incoming AS (SELECT * FROM {{records}})
SELECT *,
    reason IS NULL AND row_number() OVER (
        PARTITION BY event_id, reason ORDER BY modified_at, file_name, line_no
    ) = 1 AS is_first,
    event_id IN (SELECT lower(event_id) FROM user_events) AS is_stored
FROM {{screened}}
