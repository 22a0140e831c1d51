SELECT * REPLACE (lower(event_type) AS event_type) FROM {{parsed_rows}}
