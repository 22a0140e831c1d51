-- The stored events, each with the number of its user's visit.
SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id)
    AS session_no
FROM (
    SELECT *,
        coalesce(event_timestamp > lag(event_timestamp) OVER in_time + INTERVAL 30 MINUTE, true)
            AS opens
    FROM {{measured}}
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
)
