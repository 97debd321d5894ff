SELECT run_date, count(*) AS bronze_count, CAST(sum(kept) AS BIGINT) AS silver_count,
       100 * silver_count / bronze_count AS match_pct,
       100 * silver_count >= 95 * bronze_count AS passed,
       CASE WHEN silver_count = 0 THEN 'empty_silver'
            WHEN NOT passed THEN 'below_threshold' ELSE 'ok' END AS reason
FROM ${kept_per_line}
GROUP BY run_date
