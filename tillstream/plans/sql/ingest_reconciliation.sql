SELECT file_name,
    count(line_no) AS records,
    count(*) FILTER (reason = 'corrupt_record') AS corrupt,
    count(*) FILTER (reason <> 'corrupt_record') AS rejected,
    count(*) FILTER (reason IS NULL AND is_stored) AS already_stored,
    count(*) FILTER (reason IS NULL AND NOT is_stored AND NOT is_first) AS repeated,
    count(*) FILTER (NOT is_stored AND is_first) AS inserted
FROM {{visible_files}} files
LEFT JOIN {{screened_records}} screened USING (file_name)
GROUP BY file_name
