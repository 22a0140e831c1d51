WITH marked AS (
    SELECT *,
        [product_name, product_category]
            IS DISTINCT FROM lag([product_name, product_category]) OVER in_time AS differs
    FROM {{stored}}
    WINDOW in_time AS (PARTITION BY product_id ORDER BY event_timestamp, event_id)
), numbered AS (
    SELECT *,
        count(*) FILTER (differs) OVER (PARTITION BY product_id ORDER BY event_timestamp, event_id)
            AS version_no
    FROM marked
)
SELECT product_id, version_no, product_name, product_category,
    min(event_timestamp) AS valid_from,
    lead(min(event_timestamp)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to,
    count(*) AS events
FROM numbered
GROUP BY product_id, version_no, product_name, product_category
