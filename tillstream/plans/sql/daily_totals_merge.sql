SELECT event_date, product_id,
    count(*) FILTER (is_view) AS views,
    count(*) FILTER (is_purchase) AS purchases,
    sum(paid)::DECIMAL(20, 2) AS revenue,
    CASE count(*) FILTER (ingested_at >= TIMESTAMP '2024-01-24')
        WHEN 0 THEN 'unchanged'
        WHEN count(*) THEN 'inserted'
        ELSE 'updated'
    END AS merge_action
FROM {{measured}}
GROUP BY event_date, product_id
