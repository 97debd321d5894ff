WITH objects AS (
    SELECT run_date, list_distinct(json_keys(document)) AS keys,
           count(*) OVER (PARTITION BY run_date) AS total
    FROM (SELECT run_date, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS document
          FROM bronze_lines)
    WHERE json_type(document) = 'OBJECT'
)
SELECT run_date, json_key, count(*) AS line_count, 100 * count(*) / total AS share_pct,
       json_key IN ('event_id', 'user_id', 'event_type', 'timestamp', 'product_id', 'category',
                    'price', 'device', 'ip_address') AS expected
FROM (SELECT run_date, total, unnest(keys) AS json_key FROM objects)
GROUP BY run_date, json_key, total
