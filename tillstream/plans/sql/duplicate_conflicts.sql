SELECT event_id,
    count(*) AS deliveries,
    count(DISTINCT (event_type, CASE WHEN event_type <> 'view' THEN written_price END)) AS versions,
    min(seq) AS first_seq,
    arg_min(event_type, seq) = 'view' AND bool_or(event_type = 'purchase') AS purchase_lost
FROM {{screened_rows}}
WHERE corrupt_record IS NULL AND event_id IS NOT NULL AND event_type IS NOT NULL
GROUP BY event_id
HAVING versions > 1
