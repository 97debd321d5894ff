WITH events AS ${timed_events}, clicks AS (
    SELECT user_id, product_id, "timestamp", min(device) AS device
    FROM events WHERE event_type = 'click' GROUP BY ALL
)
SELECT p.event_id, p.user_id, p.product_id, p."timestamp" AS purchased_at,
       p.device, p.amount AS price,
       if(c."timestamp" >= p."timestamp" - INTERVAL 168 HOUR, c."timestamp", NULL) AS clicked_at,
       if(clicked_at IS NULL, NULL, c.device) AS click_device
FROM (FROM events WHERE event_type = 'purchase') p
ASOF LEFT JOIN clicks c
    ON c.user_id = p.user_id AND c.product_id = p.product_id AND p."timestamp" >= c."timestamp"
