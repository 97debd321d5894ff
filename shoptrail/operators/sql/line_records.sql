-- The records on the raw lines: one for a JSON object, and one for each object of an array.
WITH documents AS (
    SELECT line_id, run_date, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS document
    FROM bronze_lines
), records AS (
    SELECT line_id, run_date,
           unnest(CASE json_type(document)
                  WHEN 'OBJECT' THEN [document]
                  WHEN 'ARRAY' THEN json_extract(document, '$[*]') END) AS r
    FROM documents
)
SELECT line_id, run_date,
       r ->> 'event_id' AS event_id, r ->> 'user_id' AS user_id, r ->> 'event_type' AS event_type,
       r ->> 'timestamp' AS "timestamp", r ->> 'product_id' AS product_id,
       r ->> 'category' AS category,
       CASE WHEN json_type(r, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(r ->> 'price' AS DOUBLE) END AS price,
       r ->> 'device' AS device, r ->> 'ip_address' AS ip_address, r AS record
FROM records
WHERE json_type(r) = 'OBJECT'
