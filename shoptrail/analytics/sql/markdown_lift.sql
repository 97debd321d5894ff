WITH products AS (
    SELECT c.category,
           count(*) FILTER (event_type = 'page_view' AND abs(c.price - e.price) <= 0.005) AS lv,
           count(*) FILTER (event_type = 'purchase' AND abs(c.price - e.price) <= 0.005) AS lp,
           count(*) FILTER (event_type = 'page_view' AND c.price - e.price > 0.005) AS mv,
           count(*) FILTER (event_type = 'purchase' AND c.price - e.price > 0.005) AS mp
    FROM ${identified_events} e JOIN product_catalog c USING (product_id)
    WHERE amount > 0
    GROUP BY product_id, c.category
    HAVING lv > 0 AND mv > 0
)
SELECT category, count(*) AS products,
       CAST(sum(lv) AS BIGINT) AS list_page_views, CAST(sum(lp) AS BIGINT) AS list_purchases,
       CAST(sum(mv) AS BIGINT) AS markdown_page_views,
       CAST(sum(mp) AS BIGINT) AS markdown_purchases,
       sum(mp * lv / (lv + mv)) / nullif(sum(lp * mv / (lv + mv)), 0) AS lift
FROM products
GROUP BY category
