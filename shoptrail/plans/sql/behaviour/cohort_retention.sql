WITH activity AS (
    SELECT user_id, date_trunc('week', first_date)::DATE AS cohort_week,
           ((date - cohort_week) // 7)::INTEGER AS week_offset,
           count(DISTINCT user_id) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM user_days
)
SELECT cohort_week, week_offset, count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM activity
GROUP BY cohort_week, week_offset, cohort_users
