SELECT date_trunc('hour', event_timestamp) AS hour_start, product_category,
    count(*) FILTER (is_view) AS views,
    count(*) FILTER (is_purchase) AS purchases,
    sum(paid)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT user_id) AS active_users
FROM {{measured}}
GROUP BY hour_start, product_category
