WITH grid AS (
    SELECT category, unnest((SELECT list(DISTINCT date) FROM wh_product_sales)) AS date
    FROM (SELECT DISTINCT category FROM wh_product_sales)
), daily AS (
    SELECT date, category, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units
    FROM grid LEFT JOIN wh_product_sales USING (date, category)
    GROUP BY ALL
)
SELECT *, median(units) OVER recent AS baseline,
       CASE WHEN units > 2 * baseline THEN 'high' WHEN units < baseline / 2 THEN 'low'
            ELSE 'normal' END AS flag
FROM daily
WINDOW recent AS (PARTITION BY category ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 28
