WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM ${timed_events}
), members AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since,
       count(*) AS active_users, cohort_size, 100 * count(*) / cohort_size AS retention_pct
FROM weeks JOIN members USING (user_id)
GROUP BY cohort_week, week, cohort_size
