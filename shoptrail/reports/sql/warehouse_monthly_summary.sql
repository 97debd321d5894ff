SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) FILTER (gold_table = 'daily_active_users') AS days_loaded,
       avg(unique_users) AS avg_daily_users,
       count(DISTINCT product_id) AS products_sold,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units_sold,
       coalesce(sum(revenue), 0) AS revenue,
       coalesce(100 * sum(purchases) / nullif(sum(page_views), 0), 0) AS conversion_pct
FROM ${warehouse_rows}
GROUP BY ALL
