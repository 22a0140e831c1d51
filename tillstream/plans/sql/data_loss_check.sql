WITH days AS (
    SELECT left(event_timestamp, 10)::DATE AS action_date,
        count(*) AS actions,
        count(DISTINCT event_id) AS ids,
        count(DISTINCT event_id) FILTER (event_id IN (SELECT lower(event_id) FROM user_events))
            AS stored_ids
    FROM {{identified_actions}}
    WHERE event_id IS NOT NULL
    GROUP BY action_date
)
SELECT action_date, actions, stored_ids, ids - stored_ids AS missing_ids, actions - ids AS collided,
    ((missing_ids * 20000 + ids) // (2 * ids) * 0.01)::DECIMAL(5, 2) AS loss_percentage
FROM days
