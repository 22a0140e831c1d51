SELECT file_name,
    count(line_no) FILTER (fault IS NULL) AS events,
    count(*) FILTER (lower(trim(event_type, ' ')) = 'purchase') AS purchases,
    count(*) FILTER (lower(trim(event_type, ' ')) = 'view') AS views
FROM {{visible_files}} files
LEFT JOIN {{records}} records USING (file_name)
GROUP BY file_name
