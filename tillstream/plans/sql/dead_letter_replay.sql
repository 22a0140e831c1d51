WITH judged AS (
    SELECT * FROM {{screened_rows}}
), known AS (
    SELECT lower(event_id) FROM user_events
    UNION
    SELECT event_id FROM judged WHERE reason IS NULL
)
SELECT seq, event_id,
    date_diff('second', TIMESTAMP '2024-01-31', event_timestamp)::INT AS seconds_ahead,
    seq = min(seq) OVER (PARTITION BY event_id) AND event_id NOT IN (FROM known) AS inserted
FROM judged
WHERE reason = 'future_timestamp'
    AND event_timestamp <= TIMESTAMP '2024-01-31 00:01:00'
    AND regexp_full_match(event_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    AND length(user_id) <= 20 AND length(product_id) <= 20
    AND length(product_name) <= 255 AND length(product_category) <= 100
    AND (event_type = 'view' OR written_price IS NULL OR written_price < 99999999.995)
