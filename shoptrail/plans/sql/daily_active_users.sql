SELECT date, count(DISTINCT user_id) AS unique_users, count(*) AS total_events
FROM ${cleaned_events}
GROUP BY date
