WITH weeks AS (
    SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT user_id, date_trunc('week', event_date)::DATE AS week FROM {{measured}})
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM weeks
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
