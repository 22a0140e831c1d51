SELECT * EXCLUDE (batch_id, row_no, reason), TIMESTAMP '2024-01-31' AS ingested_at, batch_id
FROM {{batch_winners}}
WHERE event_id NOT IN (SELECT lower(event_id) FROM user_events)
