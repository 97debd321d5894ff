SELECT 'daily_active_users' AS table_name, count(*) AS row_count, CAST(NULL AS VARCHAR) AS error
FROM wh_daily_active_users
UNION ALL SELECT 'product_sales', count(*), NULL FROM wh_product_sales
UNION ALL SELECT 'funnel_metrics', count(*), NULL FROM wh_funnel_metrics
