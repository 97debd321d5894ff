SELECT date, device, CAST(page_views AS BIGINT) AS page_views,
       coalesce(1e2 * page_views / nullif(sum(page_views) OVER (PARTITION BY date), 0), 0)
           AS share_pct
FROM wh_funnel_metrics
