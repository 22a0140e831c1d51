WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held_in
    FROM (SELECT DISTINCT user_id, event_date, product_id FROM {{measured}} WHERE is_purchase)
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
    count(*) AS baskets, a.held_in AS baskets_a, b.held_in AS baskets_b,
    count(*) * (SELECT count(DISTINCT (user_id, event_date)) FROM items) / (a.held_in * b.held_in)
        AS lift
FROM items a
JOIN items b USING (user_id, event_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.held_in, b.held_in
HAVING count(*) >= 2
