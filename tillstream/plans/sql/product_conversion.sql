WITH events AS (
    SELECT *, min(event_timestamp) FILTER (is_view) OVER (PARTITION BY user_id, product_id)
        AS first_view
    FROM {{measured}}
)
SELECT product_id,
    count(base_price) > 0 AS listed,
    count(*) FILTER (is_view) AS views,
    count(*) FILTER (is_purchase) AS purchases,
    coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT user_id) FILTER (is_view) AS viewers,
    count(DISTINCT user_id) FILTER (is_purchase AND event_timestamp >= first_view)
        AS converted_viewers,
    converted_viewers / nullif(viewers, 0) AS conversion_rate
FROM events
FULL JOIN product_catalog USING (product_id)
GROUP BY product_id
