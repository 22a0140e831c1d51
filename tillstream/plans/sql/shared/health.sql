-- The store's headline figures. Ratios are taken in whole numbers, so that halves are exact.
WITH totals AS (
    SELECT count(*)::HUGEINT AS events,
        nullif(epoch_us(max(ingested_at)) - epoch_us(min(ingested_at)), 0) AS span,
        count(*) FILTER (ingested_at > TIMESTAMP '2024-01-30 23:50:00') AS recent_events,
        sum(epoch_us(ingested_at) - epoch_us(event_timestamp)) AS waited,
        count(latency) * 10000 AS divisor,
        max(latency) AS longest,
        count(*) FILTER (is_view) AS views,
        count(*) FILTER (is_purchase) AS purchases,
        count(DISTINCT event_id) AS unique_event_ids
    FROM {{measured}}
)
SELECT events::BIGINT AS total_events,
    ((events * 12000000000 + span) // (2 * span) * 0.01)::DECIMAL(20, 2) AS avg_events_per_minute,
    (recent_events * 0.1)::DECIMAL(20, 2) AS recent_events_per_minute,
    (sign(waited) * ((2 * abs(waited) + divisor) // nullif(2 * divisor, 0)) * 0.01)::DECIMAL(20, 2)
        AS avg_latency_seconds,
    longest::DECIMAL(20, 2) AS max_latency_seconds,
    ((views * 2000 + events) // nullif(2 * events, 0) * 0.1)::DECIMAL(4, 1) AS view_percentage,
    ((purchases * 2000 + events) // nullif(2 * events, 0) * 0.1)::DECIMAL(4, 1)
        AS purchase_percentage,
    unique_event_ids,
    (events - unique_event_ids)::BIGINT AS duplicates,
    recent_events
FROM totals
