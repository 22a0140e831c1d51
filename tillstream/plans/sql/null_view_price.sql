SELECT * REPLACE (CASE WHEN event_type IS DISTINCT FROM 'view' THEN price END AS price)
FROM {{parsed_rows}}
