WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, ip_address, date) AS basket, product_id
    FROM ${timed_events}
    WHERE event_type = 'page_view' AND product_id IS NOT NULL
), bounds AS (
    SELECT max(basket) AS total, greatest(5, total / 5000) AS needed FROM items
), twos AS (
    SELECT basket, [a.product_id, b.product_id] AS products
    FROM items a JOIN items b USING (basket) WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY products) >= (SELECT needed FROM bounds)
), threes AS (
    SELECT basket, list_append(s.products, product_id) AS products
    FROM twos s JOIN items USING (basket) WHERE product_id > s.products[-1]
    QUALIFY count(*) OVER (PARTITION BY s.products, product_id) >= (SELECT needed FROM bounds)
), fours AS (
    SELECT basket, list_append(s.products, product_id) AS products
    FROM threes s JOIN items USING (basket) WHERE product_id > s.products[-1]
    QUALIFY count(*) OVER (PARTITION BY s.products, product_id) >= (SELECT needed FROM bounds)
)
SELECT products, CAST(len(products) AS INTEGER) AS set_size, count(*) AS sessions,
       count(*) / (SELECT total FROM bounds) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY products
