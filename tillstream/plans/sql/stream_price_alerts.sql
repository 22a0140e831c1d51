SELECT event_id, product_id, price, base AS base_price,
    CASE
        WHEN listed.product_id IS NULL THEN 'unknown_product'
        WHEN price IS NULL THEN 'no_price'
        WHEN price < 0.9 * base - 0.005 THEN 'too_low'
        WHEN price > 1.1 * base + 0.005 THEN 'too_high'
    END AS alert
FROM user_events
LEFT JOIN (
    SELECT product_id, try_cast(base_price::VARCHAR AS DECIMAL(20, 2)) AS base FROM product_catalog
) listed USING (product_id)
WHERE event_type = 'purchase' AND alert IS NOT NULL
