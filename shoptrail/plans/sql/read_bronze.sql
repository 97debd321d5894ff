SELECT * EXCLUDE (line_id, run_date, record), run_date
FROM ${line_records}
WHERE coalesce(event_id, user_id, event_type, "timestamp", product_id, category,
               CAST(price AS VARCHAR), device, ip_address) IS NOT NULL
