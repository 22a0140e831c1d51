WITH files AS (
    SELECT file_name,
        regexp_full_match(file_name, 'events_\d{8}_\d{6}_\d{6,}\.csv') AS name_ok,
        file_name IN (
            SELECT file_name
            FROM {{filled_lines}}
            WHERE is_header AND regexp_replace(line, '^\x{FEFF}', '')
                = 'event_id,user_id,product_id,product_name,product_category,'
                    || 'event_type,price,event_timestamp'
        ) AS header_ok,
        ends_with(file_text, chr(10)) AS ends_complete
    FROM {{visible_files}}
)
SELECT files.*,
    count(line_no) AS records,
    count(fault) AS corrupt,
    count(line_no) FILTER (
        fault IS NULL AND NOT regexp_full_match(
            coalesce(event_id, ''), '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'
        )
    ) AS bad_ids,
    count(price) FILTER (event_type = 'view') AS priced_views,
    count(*) FILTER (event_type = 'purchase' AND (isfinite(price) AND price > 0) IS NOT TRUE)
        AS unpriced_purchases
FROM files
LEFT JOIN {{records}} parsed USING (file_name)
GROUP BY ALL
