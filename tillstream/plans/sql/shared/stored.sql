-- The stored events, with their times as plain UTC timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
    make_timestamp(epoch_us(ingested_at)) AS ingested_at
)
FROM user_events
