SELECT * FROM {{stored}}
UNION ALL
SELECT event_id, user_id, product_id, product_name, product_category, event_type, price,
    event_timestamp, TIMESTAMP '2024-01-31'
FROM {{screened_records}}
WHERE is_first AND NOT is_stored
