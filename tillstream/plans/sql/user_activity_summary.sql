SELECT user_id,
    count(*) FILTER (is_view) AS views,
    count(*) FILTER (is_purchase) AS purchases,
    sum(paid)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT event_date) AS active_days,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen,
    max(event_timestamp) FILTER (is_purchase) AS last_purchase_at,
    first(product_category ORDER BY in_category DESC, product_category) AS favourite_category
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id, product_category) AS in_category
    FROM {{measured}}
)
GROUP BY user_id
