SELECT instance_id,
    count(*) AS batches,
    CASE WHEN count(DISTINCT processed) > 1 THEN regr_intercept(seconds, processed) END
        AS overhead_seconds,
    CASE WHEN count(DISTINCT processed) > 1 THEN regr_slope(seconds, processed) END
        AS seconds_per_record
FROM {{log_entries}}
WHERE kind = 'batch'
GROUP BY instance_id
