SELECT (row_number() OVER (ORDER BY ingested_at DESC NULLS LAST, event_id))::INT AS place, *
FROM {{stored}}
QUALIFY place <= 10
