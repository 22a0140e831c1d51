WITH events AS (
    SELECT * FROM {{stored}} WHERE ingested_at IS NOT NULL
), pauses AS (
    SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS stopped_at, ingested_at AS resumed_at
    FROM events
    QUALIFY resumed_at > stopped_at + INTERVAL 10 MINUTE
)
SELECT stopped_at, resumed_at,
    ((epoch_us(resumed_at) - epoch_us(stopped_at)) * 0.000001)::DECIMAL(20, 6) AS gap_seconds,
    count(event_id) AS waiting_events
FROM pauses
LEFT JOIN events ON event_timestamp < resumed_at AND ingested_at >= resumed_at
GROUP BY stopped_at, resumed_at
