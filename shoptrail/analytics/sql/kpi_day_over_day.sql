WITH events AS ${timed_events}, metrics AS ${headline_kpis}
SELECT m.*, p.value AS previous, 100 * m.value / nullif(p.value, 0) AS pct_of_previous
FROM metrics m LEFT JOIN metrics p ON p.metric = m.metric AND p.date = m.date - 1
