WITH incoming AS (SELECT * FROM {{parsed_rows}})
SELECT * EXCLUDE (event_time) REPLACE (event_time AS event_timestamp)
FROM {{timed}}
WHERE event_time IS NOT NULL
