-- The run dates of "gold" that the warehouse would refuse.
SELECT run_date FROM ${rule_breaches}
UNION
SELECT run_date FROM gold WHERE gold_table = 'product_sales'
GROUP BY run_date, date, product_id HAVING count(*) > 1
