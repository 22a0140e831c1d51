WITH events AS (SELECT * FROM {{measured}})
SELECT bought.event_id, bought.user_id, bought.product_id,
    count(seen.event_id) AS views_before,
    first(seen.event_id ORDER BY seen.event_timestamp DESC, seen.event_id) AS view_event_id,
    min(epoch_us(bought.event_timestamp) - epoch_us(seen.event_timestamp)) // 1000000
        AS seconds_to_purchase
FROM (FROM events WHERE is_purchase) bought
LEFT JOIN (FROM events WHERE is_view) seen
    ON seen.user_id = bought.user_id
    AND seen.product_id = bought.product_id
    AND seen.event_timestamp
        BETWEEN bought.event_timestamp - INTERVAL 24 HOUR AND bought.event_timestamp
GROUP BY bought.event_id, bought.user_id, bought.product_id
