SELECT product_id, c.category,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'add_to_cart') AS adds_to_cart,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(if(event_type = 'purchase', amount, 0)) AS revenue,
       if(page_views = 0, 0, purchases / page_views) AS conversion_rate
FROM product_catalog c LEFT JOIN ${identified_events} USING (product_id)
GROUP BY product_id, c.category
