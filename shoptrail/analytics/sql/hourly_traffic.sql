SELECT CAST(isodow(date) AS INTEGER) AS weekday, CAST(hour("timestamp") AS INTEGER) AS hour,
       count(*) AS events, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(if(event_type = 'purchase', amount, 0)) AS revenue
FROM ${timed_events}
GROUP BY ALL
