SELECT date_trunc('hour', event_timestamp) AS hour_start,
    count(*) AS events,
    count(*) FILTER (is_purchase) AS purchases,
    (10 * purchases - 3 * events) / sqrt(21 * events) AS z_score,
    pow(10 * purchases - 3 * events, 2) > 9 * 21 * events AS drifted
FROM {{measured}}
GROUP BY hour_start
