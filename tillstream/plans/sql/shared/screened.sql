-- The rows of `incoming` as they would be stored, each with the first rule it fails.
WITH cleaned AS (
    SELECT * REPLACE (
            lower(trim(event_id, ' ')) AS event_id,
            trim(user_id, ' ') AS user_id,
            trim(product_id, ' ') AS product_id,
            trim(product_name, ' ') AS product_name,
            trim(product_category, ' ') AS product_category,
            lower(trim(event_type, ' ')) AS event_type
        ),
        event_id AS written_id
    FROM {{timed}}
)
SELECT * REPLACE (
        CASE WHEN event_type = 'purchase' THEN try_cast(price::VARCHAR AS DECIMAL(10, 2)) END
            AS price,
        event_time AS event_timestamp
    ),
    price AS written_price,
    CASE
        WHEN corrupt_record IS NOT NULL THEN 'corrupt_record'
        WHEN (event_id || user_id || product_id || product_name || product_category || event_type
            || event_timestamp) IS NULL THEN 'missing_required'
        WHEN event_type NOT IN ('view', 'purchase') THEN 'bad_event_type'
        WHEN price < 0 THEN 'price_below_min'
        WHEN event_time IS NULL THEN 'bad_timestamp'
        WHEN event_time > TIMESTAMP '2024-01-31' THEN 'future_timestamp'
        WHEN NOT regexp_full_match(event_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
            THEN 'bad_uuid'
        WHEN length(user_id) > 20 OR length(product_id) > 20 OR length(product_name) > 255
            OR length(product_category) > 100 THEN 'too_long'
        WHEN event_type = 'purchase' AND (isnan(price) OR price >= 99999999.995)
            THEN 'price_not_storable'
    END AS reason
FROM cleaned
