SELECT count(*) AS total_events FROM user_events
