SELECT * FROM {{parsed_rows}} WHERE lower(event_type) IN ('view', 'purchase')
