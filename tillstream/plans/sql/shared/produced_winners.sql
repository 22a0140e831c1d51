-- The event of the first action, per id, that is stored when the shop's actions are landed.
WITH landed AS (
    SELECT action_id, event_id, user_id, event_timestamp,
        nullif(regexp_replace(COLUMNS('^product_|^event_type$'), '[\r\n]', ' ', 'g'), ''),
        CASE WHEN actions.event_type = 'purchase'
            THEN coalesce(try_cast(price::VARCHAR AS DECIMAL(38, 2))::VARCHAR::DOUBLE, price)
        END AS price
    FROM {{identified_actions}} actions
    LEFT JOIN product_catalog USING (product_id)
), incoming AS (
    SELECT *, NULL::VARCHAR AS corrupt_record FROM landed
)
SELECT event_id, user_id, product_id, product_name, product_category, event_type, price,
    event_timestamp
FROM {{screened}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY action_id) = 1
