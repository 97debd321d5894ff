SELECT date, product_id, category, count(*) AS units_sold, sum(price) AS revenue
FROM ${cleaned_events}
WHERE event_type = 'purchase'
GROUP BY ALL
