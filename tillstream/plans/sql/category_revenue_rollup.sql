SELECT ['category_day', 'category', 'day', 'total'][grouping(product_category, event_date) + 1]
    AS grain,
    product_category, event_date,
    count(*) FILTER (is_view) AS views,
    count(*) FILTER (is_purchase) AS purchases,
    coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT user_id) FILTER (is_purchase) AS buyers
FROM {{measured}}
GROUP BY CUBE (product_category, event_date)
