WITH final AS (
    SELECT event_date, paid, false AS is_new FROM {{measured}}
    UNION ALL
    SELECT event_timestamp::DATE, coalesce(price, 0), true
    FROM {{screened_records}}
    WHERE is_first AND NOT is_stored
)
SELECT event_date,
    count(*) FILTER (NOT is_new) AS events_before,
    count(*) FILTER (is_new) AS inserted,
    count(*) AS events_after,
    sum(paid)::DECIMAL(20, 2) AS revenue_after
FROM final
GROUP BY event_date
