SELECT run_date, count(*) AS product_events, count(*) - count(c.product_id) AS unknown_product,
       count(c.product_id) FILTER (e.category IS DISTINCT FROM c.category) AS wrong_category,
       count(c.product_id) FILTER (e.price IS NULL OR isnan(e.price)) AS missing_price,
       count(c.product_id) FILTER (NOT isnan(e.price) AND abs(e.price - c.price) > 0.005)
           AS other_price
FROM ${identified_events} e LEFT JOIN product_catalog c ON c.product_id = e.product_id
WHERE e.product_id IS NOT NULL
GROUP BY run_date
