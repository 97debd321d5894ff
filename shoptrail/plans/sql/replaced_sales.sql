-- The sales table after each acceptable batch of "delivered" has replaced its date.
WITH batches AS (
    SELECT date, product_id, category,
           CAST(count(*) AS INTEGER) AS units_sold, sum(price) AS revenue
    FROM ${cleaned}
    WHERE event_type = 'purchase' AND date = run_date
    GROUP BY ALL
), accepted AS (
    SELECT date FROM batches GROUP BY date
    HAVING count(*) = count(DISTINCT product_id)
       AND max(greatest(length(product_id), length(category))) <= 50
)
FROM batches SEMI JOIN accepted USING (date)
UNION ALL BY NAME
FROM wh_product_sales ANTI JOIN accepted USING (date)
