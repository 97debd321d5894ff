SELECT date, unique_users AS total_users, total_events, purchases AS total_purchases,
       page_views AS total_page_views,
       if(page_views = 0, 0, 100 * purchases / page_views) AS conversion_pct,
       revenue AS total_revenue
FROM ${calendar_totals}
