WITH events AS ${punctual_events}
SELECT DISTINCT c.user_id, c.product_id, c."timestamp" AS carted_at
FROM (FROM events WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL) c
ASOF LEFT JOIN (FROM events WHERE event_type = 'purchase') p
    ON p.user_id = c.user_id AND p.product_id = c.product_id AND c."timestamp" <= p."timestamp"
WHERE p."timestamp" IS NULL OR p."timestamp" > c."timestamp" + INTERVAL 24 HOUR
