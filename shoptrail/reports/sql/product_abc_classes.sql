WITH products AS (
    SELECT product_id, CAST(round(sum(revenue), 2) AS DECIMAL(24, 2)) AS money
    FROM wh_product_sales GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER best AS position, sum(money) OVER best AS reached,
           sum(money) OVER () AS total
    FROM products
    WINDOW best AS (ORDER BY money DESC, product_id)
)
SELECT product_id, CAST(money AS DOUBLE) AS revenue, position,
       if(total > 0, 100 * CAST(reached AS DOUBLE) / total, NULL) AS cumulative_pct,
       CASE WHEN total <= 0 THEN 'C' WHEN reached - money < 0.80 * total THEN 'A'
            WHEN reached - money < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
