-- The incoming rows whose line parsed.
SELECT * EXCLUDE (file_name, received_at, corrupt_record)
FROM raw_events WHERE corrupt_record IS NULL
