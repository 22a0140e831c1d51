SELECT event_id, event_type, price, event_timestamp, file_name,
    CASE WHEN modified_at < TIMESTAMPTZ '2024-01-16 00:00:00+00' THEN 1 ELSE 2 END AS run_no
FROM {{screened_records}}
WHERE is_first
