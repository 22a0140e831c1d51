WITH days AS (
    SELECT ingested_at::DATE AS ingest_date,
        count(*) AS events,
        list(latency::DECIMAL(20, 6) ORDER BY latency) AS latencies,
        count(*) FILTER (latency < 15) AS within_goal
    FROM {{measured}}
    WHERE ingested_at IS NOT NULL
    GROUP BY ingest_date
)
SELECT ingest_date, events,
    latencies[ceil(0.50 * events)::BIGINT] AS p50_seconds,
    latencies[ceil(0.95 * events)::BIGINT] AS p95_seconds,
    latencies[ceil(0.99 * events)::BIGINT] AS p99_seconds,
    latencies[events] AS max_seconds,
    within_goal
FROM days
