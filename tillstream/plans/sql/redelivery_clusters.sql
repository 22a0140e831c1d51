WITH RECURSIVE holdings AS (
    SELECT DISTINCT file_name, lower(trim(event_id, ' ')) AS id
    FROM raw_events
    WHERE corrupt_record IS NULL
        AND regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
), spokes AS (
    SELECT DISTINCT file_name, min(file_name) OVER (PARTITION BY id) AS neighbour FROM holdings
), links AS (
    SELECT file_name, neighbour FROM spokes UNION SELECT neighbour, file_name FROM spokes
), reached (file_name, origin) AS (
    SELECT DISTINCT file_name, file_name FROM raw_events
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (file_name) WHERE origin < neighbour
)
SELECT *, count(*) OVER (PARTITION BY cluster_file) AS cluster_size
FROM (SELECT file_name, min(origin) AS cluster_file FROM reached GROUP BY file_name)
