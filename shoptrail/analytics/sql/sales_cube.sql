SELECT CAST(grouping(week, category, device) AS INTEGER) AS level, week, category, device,
       count(*) AS units_sold, sum(price) AS revenue, count(DISTINCT user_id) AS buyers
FROM (SELECT *, CAST(date_trunc('week', date) AS DATE) AS week FROM ${cleaned_events})
WHERE event_type = 'purchase'
GROUP BY CUBE (week, category, device)
HAVING count(*) > 0
