-- The lines of visible files that are not blank. The first of each file is its header.
SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
FROM (
    SELECT file_name, modified_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT *, string_split_regex(file_text, '\r?\n') AS lines FROM {{visible_files}})
)
WHERE trim(line, ' ') <> ''
