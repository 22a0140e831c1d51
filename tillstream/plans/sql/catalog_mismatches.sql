SELECT product_id, events.product_name, events.product_category,
    CASE
        WHEN listed.product_id IS NULL THEN 'unknown_product'
        WHEN events.product_name = listed.product_name THEN 'category_differs'
        WHEN events.product_category = listed.product_category THEN 'name_differs'
        ELSE 'both_differ'
    END AS problem,
    listed.product_name AS catalog_name,
    listed.product_category AS catalog_category,
    count(*) AS events,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen
FROM {{stored}} events
LEFT JOIN product_catalog listed USING (product_id)
WHERE events.product_name IS DISTINCT FROM listed.product_name
    OR events.product_category IS DISTINCT FROM listed.product_category
GROUP BY ALL
