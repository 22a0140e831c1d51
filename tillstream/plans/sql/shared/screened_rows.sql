-- The incoming parsed rows, screened.
WITH incoming AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM raw_events
)
SELECT * FROM {{screened}}
