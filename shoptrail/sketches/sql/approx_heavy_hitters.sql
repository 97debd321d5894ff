WITH events AS ${identified_events}, cells AS (
    SELECT unnest(['user_id', 'ip_address', 'product_id']) AS field,
           unnest([user_id, ip_address, product_id]) AS value
    FROM events
)
SELECT field, value, count(*) AS approx_events
FROM cells
WHERE value IS NOT NULL
GROUP BY field, value
HAVING 200 * count(*) >= (SELECT count(*) FROM events)
