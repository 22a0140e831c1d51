SELECT event_type, count(*) AS count FROM user_events GROUP BY ALL
