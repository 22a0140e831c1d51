SELECT coalesce(reason, CASE WHEN is_first AND NOT is_stored THEN 'inserted' ELSE 'duplicate' END)
        AS outcome,
    count(*) AS records,
    CASE WHEN reason IS NULL THEN 'INFO' ELSE 'WARNING' END AS level
FROM {{screened_records}}
GROUP BY ALL
