WITH events AS (
    SELECT * FROM {{stored}}
), second_week AS (
    SELECT * FROM events
    WHERE event_timestamp >= TIMESTAMP '2024-01-08' AND event_timestamp < TIMESTAMP '2024-01-15'
)
SELECT 'user' AS access_path, * FROM events WHERE user_id = 'USER_000002'
UNION ALL SELECT 'product', * FROM events WHERE product_id = 'PROD_000001'
UNION ALL SELECT 'type', * FROM events WHERE event_type = 'purchase'
UNION ALL SELECT 'category', * FROM events WHERE product_category = 'Café Corner'
UNION ALL SELECT 'time', * FROM second_week
UNION ALL SELECT 'time_type', * FROM second_week WHERE event_type = 'purchase'
