WITH silver AS ${latest_deliveries}
SELECT run_date, date, device, page_views, clicks, adds_to_cart, purchases, conversion_rate
FROM ${gold}
WHERE gold_table = 'funnel_metrics'
