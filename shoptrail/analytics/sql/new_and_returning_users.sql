WITH active AS (
    SELECT *, lag(date) OVER (PARTITION BY user_id ORDER BY date) AS previous
    FROM (SELECT DISTINCT user_id, date FROM ${timed_events})
), days AS (
    SELECT date, count(*) AS active_users, count(*) FILTER (previous IS NULL) AS new_users,
           count(*) FILTER (previous = date - 1) AS retained_users,
           count(*) FILTER (previous < date - 1) AS returning_users
    FROM active
    GROUP BY date
)
SELECT d.*, coalesce(p.active_users, 0) - d.retained_users AS lapsed_users
FROM days d LEFT JOIN days p ON p.date = d.date - 1
