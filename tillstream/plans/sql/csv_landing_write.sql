WITH written AS (
    SELECT * EXCLUDE (ingested_at) REPLACE (
        price::VARCHAR AS price, strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS event_timestamp
    )
    FROM {{stored}}
)
SELECT nullif(regexp_replace(COLUMNS(*), '[\r\n]', ' ', 'g'), '') FROM written
