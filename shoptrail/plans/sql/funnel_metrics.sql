SELECT date, device,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'add_to_cart') AS adds_to_cart,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       if(page_views = 0, 0, purchases / page_views) AS conversion_rate
FROM ${cleaned_events}
GROUP BY date, device
