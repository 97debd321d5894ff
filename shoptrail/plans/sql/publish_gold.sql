WITH gold AS ${silver_to_gold}, runs AS (
    SELECT run_date, unnest(['daily_active_users', 'product_sales', 'funnel_metrics']) AS gold_table
    FROM (SELECT DISTINCT run_date FROM bronze_events)
), batches AS (
    SELECT run_date, gold_table, count(*) AS total, count(*) FILTER (date = run_date) AS on_date
    FROM gold GROUP BY ALL
), held AS (
    SELECT date AS run_date, gold_table, count(*) AS old FROM ${warehouse_rows} GROUP BY ALL
), decided AS (
    SELECT run_date, gold_table, coalesce(total, 0) AS total, coalesce(on_date, 0) AS on_date,
           coalesce(old, 0) AS old,
           CASE WHEN run_date IN ${rejected_run_dates} THEN 'rejected'
                WHEN on_date > 0 THEN 'loaded' ELSE 'skipped' END AS status
    FROM runs
    LEFT JOIN batches USING (run_date, gold_table)
    LEFT JOIN held USING (run_date, gold_table)
)
SELECT run_date, gold_table AS table_name, status, total AS gold_rows,
       total - on_date AS rows_off_date,
       if(status = 'loaded', old, 0) AS rows_deleted,
       if(status = 'loaded', on_date, 0) AS rows_inserted,
       if(status = 'loaded', on_date, old) AS rows_after
FROM decided
