SELECT week_start, product_category,
    (row_number() OVER (PARTITION BY week_start, product_category ORDER BY revenue DESC,
        product_id))::INT
        AS place,
    product_id, purchases, revenue
FROM (
    SELECT date_trunc('week', event_date)::DATE AS week_start, product_category, product_id,
        count(*) AS purchases, sum(paid)::DECIMAL(20, 2) AS revenue
    FROM {{measured}}
    WHERE is_purchase
    GROUP BY ALL
)
QUALIFY place <= 5
