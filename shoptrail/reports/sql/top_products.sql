SELECT date,
       CAST(row_number() OVER (PARTITION BY date ORDER BY revenue DESC, product_id) AS INTEGER)
           AS position,
       product_id, category, units_sold, revenue
FROM wh_product_sales
QUALIFY position <= 10
