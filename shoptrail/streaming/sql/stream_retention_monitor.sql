SELECT run_date, count(*) AS bronze_count, CAST(sum(kept) AS BIGINT) AS silver_count,
       count(*) FILTER (kept = 0) AS lost_lines, 100 * silver_count / bronze_count AS match_pct,
       100 * silver_count < 95 * bronze_count AS alert
FROM ${kept_per_line}
GROUP BY run_date
