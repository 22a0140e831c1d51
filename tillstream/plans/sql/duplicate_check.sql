SELECT *, total_rows - unique_event_ids AS duplicates
FROM (
    SELECT 'raw_events', count(*), count(DISTINCT event_id) FROM raw_events
    UNION ALL SELECT 'sink_batches', count(*), count(DISTINCT event_id) FROM sink_batches
    UNION ALL SELECT 'user_events', count(*), count(DISTINCT event_id) FROM user_events
) stages (table_name, total_rows, unique_event_ids)
