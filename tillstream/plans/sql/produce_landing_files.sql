WITH events AS (
    SELECT event_id, user_id, product_id, product_name, product_category, event_type,
        CASE WHEN event_type = 'purchase'
            THEN coalesce(try_cast(price::VARCHAR AS DECIMAL(38, 2))::VARCHAR::DOUBLE, price)
        END AS price,
        event_timestamp
    FROM {{identified_actions}} actions
    LEFT JOIN product_catalog USING (product_id)
)
SELECT nullif(regexp_replace(COLUMNS(* EXCLUDE (price, event_timestamp)), '[\r\n]', ' ', 'g'), ''),
    price, event_timestamp
FROM events
