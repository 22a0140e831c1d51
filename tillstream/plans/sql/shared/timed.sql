-- The rows of `incoming`, with `event_time` where the time is real and written exactly as agreed.
SELECT *,
    CASE WHEN strftime(try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            = event_timestamp AND length(event_timestamp) = 19 AND event_timestamp >= '0001'
        THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S')
    END AS event_time
FROM incoming
