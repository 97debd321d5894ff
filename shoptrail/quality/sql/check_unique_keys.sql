SELECT gold_table AS table_name, date, coalesce(product_id, device) AS key_value,
       count(*) AS gold_rows, count(DISTINCT run_date) AS run_dates
FROM ${silver_to_gold}
GROUP BY ALL
HAVING count(*) > 1
