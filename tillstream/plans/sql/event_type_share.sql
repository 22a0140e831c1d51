WITH counts AS (
    SELECT event_type, false AS is_total, count(*) AS count FROM user_events GROUP BY event_type
    UNION ALL
    SELECT 'Total', true, count(*) FROM user_events
)
SELECT *,
    ((count * 2000 + max(count) OVER ()) // nullif(2 * max(count) OVER (), 0) * 0.1)::DECIMAL(4, 1)
        AS percentage
FROM counts
