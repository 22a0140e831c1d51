SELECT product_id,
    count(*) FILTER (is_view) AS views,
    count(*) FILTER (is_purchase) AS purchases,
    sum(paid)::DECIMAL(20, 2) AS revenue,
    last(price ORDER BY event_timestamp, event_id) FILTER (is_purchase AND price IS NOT NULL)
        AS last_price,
    max(event_timestamp) FILTER (is_purchase AND price IS NOT NULL) AS last_priced_at
FROM {{measured}}
GROUP BY product_id
