WITH files AS (
    SELECT file_name, strlen(file_text) AS file_bytes,
        make_timestamp(epoch_us(modified_at)) AS landed_at,
        CASE WHEN landed_at < TIMESTAMP '2024-01-16' THEN 1 ELSE 2 END AS run_no
    FROM {{visible_files}}
), counted AS (
    SELECT file_name, count(*) AS found FROM {{records}} GROUP BY file_name
)
SELECT file_name, run_no, coalesce(found, 0) AS records, run_no = 2 AS was_waiting,
    CASE WHEN landed_at < TIMESTAMP '2024-01-24' THEN run_no END AS archived_in, file_bytes
FROM files LEFT JOIN counted USING (file_name)
