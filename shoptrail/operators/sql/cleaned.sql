-- The rows of "delivered" as silver keeps them, with their event date.
SELECT *, CAST("timestamp" AS DATE) AS date
FROM (
    SELECT event_id, user_id, event_type, ${instant} AS "timestamp",
           coalesce(product_id, 'unknown') AS product_id,
           coalesce(category, 'unknown') AS category,
           CASE WHEN price IS NULL OR isnan(price) THEN 0 ELSE price END AS price,
           device, ip_address, run_date
    FROM delivered
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL
)
