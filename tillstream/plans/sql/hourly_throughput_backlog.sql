WITH events AS (SELECT * FROM {{stored}} WHERE ingested_at IS NOT NULL)
SELECT hour_start,
    (SELECT count(*) FROM events WHERE date_trunc('hour', event_timestamp) = hour_start) AS created,
    (SELECT count(*) FROM events WHERE date_trunc('hour', ingested_at) = hour_start) AS ingested,
    (
        SELECT count(*) FROM events
        WHERE event_timestamp < hour_start + INTERVAL 1 HOUR
            AND ingested_at >= hour_start + INTERVAL 1 HOUR
    ) AS backlog
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR) period (hour_start)
