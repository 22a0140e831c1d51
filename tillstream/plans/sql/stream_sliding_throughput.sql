SELECT period_start,
    count(*) AS events,
    (count(*) * 0.1)::DECIMAL(20, 2) AS events_per_minute,
    max(latency)::DECIMAL(20, 6) AS max_latency_seconds,
    count(*) FILTER (latency >= 15) AS slow_events
FROM (
    SELECT latency, date_trunc('minute', ingested_at) - to_minutes(unnest(range(10)))
        AS period_start
    FROM {{measured}}
    WHERE ingested_at IS NOT NULL
)
GROUP BY period_start
