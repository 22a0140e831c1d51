-- The stored events that meet the limits for new rows.
SELECT * FROM {{stored}}
WHERE regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
    AND length(user_id) <= 20 AND length(product_id) <= 20
    AND length(product_name) <= 255 AND length(product_category) <= 100
    AND event_type IN ('view', 'purchase') AND coalesce(price, 0) >= 0
