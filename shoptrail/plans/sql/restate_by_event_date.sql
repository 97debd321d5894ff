SELECT date, count(DISTINCT user_id) AS unique_users, count(*) AS total_events,
       count(DISTINCT run_date) AS run_dates
FROM ${latest_deliveries}
GROUP BY date
