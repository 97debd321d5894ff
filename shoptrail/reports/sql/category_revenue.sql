SELECT *,
       CAST(row_number() OVER (PARTITION BY date ORDER BY revenue, category) AS INTEGER) AS position
FROM (SELECT date, category, round(sum(revenue), 2) AS revenue FROM wh_product_sales GROUP BY ALL)
