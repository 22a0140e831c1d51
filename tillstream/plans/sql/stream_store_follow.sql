WITH totals AS (
    SELECT product_id, count(*) AS events,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(20, 2) AS revenue
    FROM user_events
    GROUP BY product_id
)
SELECT unnest(['early', 'late']) AS follower, * FROM totals
