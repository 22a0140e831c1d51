SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp),
    TIMESTAMP '2024-01-31' AS ingested_at
FROM sink_batches
