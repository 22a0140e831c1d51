-- The rows of validated batches as they would be stored, each with the first limit it breaks.
SELECT * REPLACE (
        lower(event_id) AS event_id,
        try_cast(price::VARCHAR AS DECIMAL(10, 2)) AS price,
        make_timestamp(epoch_us(event_timestamp)) AS event_timestamp
    ),
    CASE
        WHEN NOT regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            THEN 'bad_uuid'
        WHEN length(user_id) > 20 OR length(product_id) > 20 OR length(product_name) > 255
            OR length(product_category) > 100 THEN 'too_long'
        WHEN event_type NOT IN ('view', 'purchase') THEN 'bad_event_type'
        WHEN price < 0 OR isnan(price) OR price >= 99999999.995 THEN 'price_not_storable'
    END AS reason
FROM sink_batches
