WITH rejects AS (
    SELECT received_at, reason,
        CASE WHEN reason = 'future_timestamp'
            AND regexp_full_match(event_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
            AND length(user_id) <= 20 AND length(product_id) <= 20
            AND length(product_name) <= 255 AND length(product_category) <= 100
            AND (event_type = 'view' OR written_price IS NULL OR written_price < 99999999.995)
        THEN CASE
            WHEN event_timestamp <= TIMESTAMP '2024-01-31 00:01:00' THEN 1
            WHEN event_timestamp <= TIMESTAMP '2024-02-01' THEN 2
        END END AS replay
    FROM {{screened_rows}}
    WHERE reason IS NOT NULL
)
SELECT received_at::DATE AS received_date, reason, count(*) AS quarantined,
    count(*) FILTER (replay = 1) AS released_first,
    count(*) FILTER (replay = 2) AS released_second,
    count(*) FILTER (replay IS NULL) AS still_open,
    floor(
        (epoch_us(TIMESTAMP '2024-01-31') - min(epoch_us(received_at)) FILTER (replay IS NULL)) / 1e6
    )::BIGINT AS oldest_open_seconds
FROM rejects
GROUP BY ALL
