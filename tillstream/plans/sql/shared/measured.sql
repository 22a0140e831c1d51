-- The stored events, with the values that reports count and add up.
SELECT *,
    event_timestamp::DATE AS event_date,
    event_type = 'view' AS is_view,
    event_type = 'purchase' AS is_purchase,
    CASE WHEN event_type = 'purchase' THEN coalesce(price, 0) ELSE 0 END AS paid,
    (epoch_us(ingested_at) - epoch_us(event_timestamp)) * 0.000001 AS latency
FROM {{stored}}
