WITH events AS (SELECT * FROM {{measured}})
SELECT event_id, user_id, product_id, event_timestamp,
    CASE WHEN event_timestamp > TIMESTAMP '2024-01-30 23:30:00' THEN 'pending' ELSE 'abandoned' END
        AS status
FROM events seen
WHERE is_view AND NOT EXISTS (
    FROM events bought
    WHERE bought.is_purchase
        AND bought.user_id = seen.user_id
        AND bought.product_id = seen.product_id
        AND bought.event_timestamp
            BETWEEN seen.event_timestamp AND seen.event_timestamp + INTERVAL 30 MINUTE
)
