SELECT instance_id, logged_at::DATE AS log_date,
    count(*) AS batches,
    sum(processed)::BIGINT AS processed,
    sum(inserted)::BIGINT AS inserted,
    sum(seconds)::DECIMAL(20, 2) AS busy_seconds,
    sum(processed - inserted)::BIGINT AS duplicates_skipped,
    count(*) FILTER (seconds > 10) AS overruns,
    sum(processed) / nullif(sum(seconds), 0)::DOUBLE AS records_per_second
FROM {{log_entries}}
WHERE kind = 'batch'
GROUP BY instance_id, log_date
