SELECT received_at::DATE AS received_date,
    coalesce(reason, 'accepted') AS reason,
    count(*) AS records,
    count(DISTINCT file_name) AS files,
    count(*) / sum(count(*)) OVER (PARTITION BY received_at::DATE) AS share
FROM {{screened_rows}}
GROUP BY 1, 2
