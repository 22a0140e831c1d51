SELECT lag(number) OVER (ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing,
    number - first_missing AS missing_files
FROM (
    SELECT DISTINCT
        try_cast(regexp_extract(file_name, '^events_\d{8}_\d{6}_(\d{6,18})\.csv$', 1) AS BIGINT)
            AS number
    FROM landing_files
)
QUALIFY missing_files > 0
