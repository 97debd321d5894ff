SELECT run_date, CAST(run_date - date AS INTEGER) AS lag_days, count(*) AS events,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY run_date) AS share_pct,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(if(event_type = 'purchase', price, 0)) AS revenue
FROM ${cleaned_events}
GROUP BY run_date, date
