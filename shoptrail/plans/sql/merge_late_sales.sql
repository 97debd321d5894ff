WITH late AS (
    SELECT date, product_id, min(category) AS category,
           count(*) AS units_sold, sum(price) AS revenue
    FROM ${cleaned_events}
    WHERE event_type = 'purchase' AND date < run_date
      AND length(product_id) <= 50 AND length(category) <= 50
    GROUP BY date, product_id
)
SELECT date, product_id, coalesce(w.category, late.category) AS category,
       CAST(coalesce(w.units_sold, 0) + coalesce(late.units_sold, 0) AS INTEGER) AS units_sold,
       coalesce(w.revenue, 0) + coalesce(late.revenue, 0) AS revenue,
       CASE WHEN late.units_sold IS NULL THEN 'unchanged'
            WHEN w.units_sold IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM wh_product_sales w FULL JOIN late USING (date, product_id)
