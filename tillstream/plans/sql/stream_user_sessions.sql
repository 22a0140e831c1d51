SELECT user_id,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count(*) AS events,
    sum(paid)::DECIMAL(20, 2) AS revenue
FROM {{session_events}}
GROUP BY user_id, session_no
