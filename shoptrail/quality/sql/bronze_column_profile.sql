WITH cells AS (
    SELECT run_date, ${instant} IS NULL AS unreadable,
           unnest(['event_id', 'user_id', 'event_type', 'timestamp', 'product_id', 'category',
                   'price', 'device', 'ip_address']) AS column_name,
           unnest([event_id, user_id, event_type, "timestamp", product_id, category,
                   CAST(if(price = 0, 0, price) AS VARCHAR), device, ip_address]) AS value
    FROM bronze_events
)
SELECT run_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(value) FILTER (CASE column_name WHEN 'price' THEN value LIKE '%nan'
                            WHEN 'timestamp' THEN unreadable ELSE value = '' END) AS unusable_count,
       count(DISTINCT value) AS distinct_count,
       CAST(max(length(value)) FILTER (column_name <> 'price') AS INTEGER) AS max_length
FROM cells
GROUP BY run_date, column_name
