-- The three gold tables of the rows in "silver", stacked.
SELECT gold_table, run_date, date, product_id, category, device, unique_users, total_events,
       units_sold, revenue, page_views, clicks, adds_to_cart, purchases,
       CASE WHEN page_views = 0 THEN 0 ELSE purchases / page_views END AS conversion_rate
FROM (
    SELECT 'daily_active_users' AS gold_table, run_date, date,
           count(DISTINCT user_id) AS unique_users, count(*) AS total_events
    FROM silver GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'product_sales' AS gold_table, run_date, date, product_id, category,
           count(*) AS units_sold, sum(price) AS revenue
    FROM silver WHERE event_type = 'purchase' GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'funnel_metrics' AS gold_table, run_date, date, device,
           count(*) FILTER (event_type = 'page_view') AS page_views,
           count(*) FILTER (event_type = 'click') AS clicks,
           count(*) FILTER (event_type = 'add_to_cart') AS adds_to_cart,
           count(*) FILTER (event_type = 'purchase') AS purchases
    FROM silver GROUP BY ALL
)
