SELECT file_name,
    first(file_name) OVER (PARTITION BY lines ORDER BY modified_at, file_name) AS original_file,
    len(lines) AS records
FROM (
    SELECT file_name, modified_at, list(line ORDER BY line_no) AS lines
    FROM {{filled_lines}}
    WHERE NOT is_header
    GROUP BY file_name, modified_at
)
QUALIFY file_name <> original_file
