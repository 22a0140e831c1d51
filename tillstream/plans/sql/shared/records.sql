-- The records of the landing files: eight fields, or the line and its fault.
WITH split AS (
    SELECT *,
        [
            nullif(
                CASE WHEN field LIKE '"%'
                    THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                    ELSE field
                END,
                ''
            )
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)
        ] AS fields
    FROM {{filled_lines}}
    WHERE NOT is_header
), judged AS (
    SELECT *,
        CASE
            WHEN len(fields) <> 8 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[7],
                ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|-?Inf')
                THEN 'bad_price'
        END AS fault,
        CASE WHEN fault IS NULL THEN fields END AS kept
    FROM split
)
SELECT file_name, modified_at, line_no,
    kept[1] AS event_id, kept[2] AS user_id, kept[3] AS product_id, kept[4] AS product_name,
    kept[5] AS product_category, kept[6] AS event_type, trim(kept[7])::DOUBLE AS price,
    kept[8] AS event_timestamp, CASE WHEN fault IS NOT NULL THEN line END AS corrupt_record, fault
FROM judged
