SELECT user_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(if(event_type = 'purchase', price, 0)) AS revenue,
       first(device ORDER BY "timestamp" DESC, device)
           FILTER (date IS NOT NULL AND device IS NOT NULL) AS last_device
FROM ${cleaned_events}
GROUP BY user_id
