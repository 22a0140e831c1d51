SELECT event_id, event_timestamp, ingested_at, latency::DECIMAL(20, 6) AS latency_seconds
FROM {{measured}}
