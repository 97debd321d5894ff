WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, ip_address, date) AS basket, product_id
    FROM ${timed_events}
    WHERE event_type IN ('add_to_cart', 'purchase') AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       a.support AS baskets_a, b.support AS baskets_b,
       count(*) * (SELECT max(basket) FROM items) / (a.support * b.support) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 2
