WITH active AS (SELECT DISTINCT user_id, date FROM ${timed_events})
SELECT d.date, count(DISTINCT user_id) FILTER (a.date = d.date) AS dau,
       count(DISTINCT user_id) FILTER (a.date > d.date - 7) AS wau,
       count(DISTINCT user_id) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT date FROM active) d JOIN active a ON a.date BETWEEN d.date - 29 AND d.date
GROUP BY d.date
