SELECT user_id, session_no::BIGINT AS session_no,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    first(product_id ORDER BY event_timestamp, event_id) AS entry_product,
    last(product_id ORDER BY event_timestamp, event_id) AS exit_product,
    count(*) FILTER (is_view) AS views,
    count(*) FILTER (is_purchase) AS purchases,
    sum(paid)::DECIMAL(20, 2) AS revenue
FROM {{session_events}}
GROUP BY user_id, session_no
