WITH counts AS (
    SELECT
        count(*) FILTER (lower(event_id) <> md5(
            user_id || '_' || product_id || '_' || strftime(event_timestamp, '%Y-%m-%d %H:%M:%S')
        )::UUID::VARCHAR) AS id_mismatch,
        count(price) FILTER (is_view) AS priced_view,
        count(*) FILTER (is_purchase AND paid <= 0) AS unpriced_purchase,
        count(*) FILTER ('' IN (
            trim(user_id, ' '), trim(product_id, ' '), trim(product_name, ' '),
                trim(product_category, ' ')
        )) AS blank_field,
        count(*) FILTER (ingested_at IS NULL) AS unstamped,
        count(*) FILTER (latency < 0) AS stored_early
    FROM {{measured}}
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE violations)
