WITH active AS (
    SELECT DISTINCT user_id, event_date AS seen_on, min(event_date) OVER (PARTITION BY user_id)
        AS first_on
    FROM {{measured}}
)
SELECT event_date,
    count(*) FILTER (seen_on = event_date) AS daily_users,
    count(*) FILTER (first_on = event_date) AS new_users,
    count(DISTINCT user_id) AS weekly_users
FROM (SELECT DISTINCT seen_on AS event_date FROM active)
JOIN active ON seen_on BETWEEN event_date - 6 AND event_date
GROUP BY event_date
