SELECT hour_start,
    sum(in_file)::BIGINT AS records,
    sum(rejected_in_file)::BIGINT AS rejected,
    rejected / records AS reject_share,
    first(file_name ORDER BY rejected_in_file DESC, file_name) AS worst_file
FROM (
    SELECT date_trunc('hour', received_at) AS hour_start, file_name,
        count(*) AS in_file, count(reason) AS rejected_in_file
    FROM {{screened_rows}}
    GROUP BY ALL
)
GROUP BY hour_start
HAVING 5 * rejected > records
