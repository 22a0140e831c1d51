SELECT seq, trim(written_id, ' ') AS event_id, user_id, product_id, product_name, product_category,
    event_type, CASE WHEN event_type = 'purchase' THEN written_price END AS price, event_timestamp
FROM {{screened_rows}}
WHERE reason IS NULL OR reason IN ('bad_uuid', 'too_long', 'price_not_storable')
