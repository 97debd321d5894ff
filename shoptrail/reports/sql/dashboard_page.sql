WITH panels AS (
    SELECT date, 'kpi' AS panel, unnest([1, 2, 3, 4]) AS position,
           unnest(['active_users', 'purchases', 'revenue', 'conversion_pct']) AS label,
           unnest([total_users, total_purchases, total_revenue, conversion_pct]) AS value
    FROM ${daily_kpis}
    UNION ALL
    SELECT date, 'funnel', stage_order, stage, events FROM ${funnel_stages}
    UNION ALL
    SELECT date, 'device', row_number() OVER (PARTITION BY date ORDER BY page_views DESC, device),
           device, page_views
    FROM wh_funnel_metrics
    UNION ALL
    SELECT date, 'category', position, category, revenue FROM ${category_revenue}
    UNION ALL
    SELECT date, 'product', position, product_id, revenue FROM ${top_products}
)
SELECT * REPLACE (CAST(position AS INTEGER) AS position)
FROM panels
WHERE date = (SELECT max(date) FROM wh_daily_active_users)
