WITH events AS ${timed_events}, carts AS (
    SELECT c.date, coalesce(c.category, 'unknown') AS category, c.amount,
           if(p."timestamp" <= c."timestamp" + INTERVAL 24 HOUR,
              (epoch_us(p."timestamp") - epoch_us(c."timestamp")) / 1e6, NULL) AS seconds
    FROM (FROM events WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL) c
    ASOF LEFT JOIN (FROM events WHERE event_type = 'purchase') p
        ON p.user_id = c.user_id AND p.product_id = c.product_id AND c."timestamp" <= p."timestamp"
)
SELECT date, category, count(*) AS carts, count(seconds) AS converted,
       sum(if(seconds IS NULL, amount, 0)) AS abandoned_value, median(seconds) AS median_seconds
FROM carts
GROUP BY date, category
