WITH commits AS (
    SELECT ingested_at,
        max(max(event_timestamp)) OVER (
            ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
    FROM {{stored}}
    WHERE ingested_at IS NOT NULL
    GROUP BY ingested_at
), lags AS (
    SELECT is_purchase, (epoch_us(newest) - epoch_us(event_timestamp)) * 0.000001 AS lag_seconds
    FROM {{measured}} events
    JOIN commits USING (ingested_at)
)
SELECT *, late_events / nullif((SELECT count(*) FROM lags), 0) AS late_share
FROM (
    SELECT limit_seconds,
        (SELECT count(*) FROM lags WHERE lag_seconds > limit_seconds) AS late_events,
        (SELECT count(*) FROM lags WHERE lag_seconds > limit_seconds AND is_purchase)
            AS late_purchases
    FROM unnest([60, 600, 3600, 21600, 86400]) limits (limit_seconds)
)
