SELECT user_id, ip_address, date, ${session_id} AS session_id,
       min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'add_to_cart') AS adds_to_cart,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(if(event_type = 'purchase', amount, 0)) AS revenue
FROM ${timed_events}
GROUP BY user_id, ip_address, date
