-- The rows and sums of each date in "stacked".
SELECT date,
       CAST(coalesce(sum(unique_users), 0) AS BIGINT) AS unique_users,
       CAST(coalesce(sum(total_events), 0) AS BIGINT) AS total_events,
       count(*) FILTER (gold_table = 'product_sales') AS sales_rows,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units_sold,
       coalesce(sum(revenue), 0) AS revenue,
       count(*) FILTER (gold_table = 'funnel_metrics') AS funnel_rows,
       CAST(coalesce(sum(page_views), 0) AS BIGINT) AS page_views,
       CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases
FROM stacked
GROUP BY date
