-- How many silver rows each raw line gives.
SELECT line_id, l.run_date, count(*) FILTER (event_id IS NOT NULL AND user_id IS NOT NULL) AS kept
FROM bronze_lines l LEFT JOIN ${line_records} USING (line_id)
GROUP BY ALL
