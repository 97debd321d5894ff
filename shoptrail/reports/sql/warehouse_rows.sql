-- The three warehouse tables, stacked.
SELECT 'daily_active_users' AS gold_table, * FROM wh_daily_active_users
UNION ALL BY NAME SELECT 'product_sales' AS gold_table, * FROM wh_product_sales
UNION ALL BY NAME SELECT 'funnel_metrics' AS gold_table, * FROM wh_funnel_metrics
