WITH fields AS (
    SELECT unnest([
        'event_id', 'user_id', 'product_id', 'product_name', 'product_category', 'event_type',
        'event_timestamp'
    ]) AS column_name
), cells AS (
    SELECT seq, column_name, cell
    FROM {{parsed_rows}}
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        event_id, user_id, product_id, product_name, product_category, event_type, event_timestamp
    ))
)
SELECT column_name,
    count(seq) - count(cell) AS null_values,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_values,
    count(*) FILTER (regexp_matches(cell, '^ | $') AND regexp_matches(cell, '[^ ]'))
        AS padded_values,
    count(DISTINCT cell) AS distinct_values,
    min(length(cell))::INT AS min_length,
    max(length(cell))::INT AS max_length
FROM fields
LEFT JOIN cells USING (column_name)
GROUP BY column_name
