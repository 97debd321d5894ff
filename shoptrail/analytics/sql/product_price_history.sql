WITH daily AS (
    SELECT product_id, date, price
    FROM ${timed_events}
    WHERE product_id IS NOT NULL AND price > 0 AND NOT isnan(price)
    GROUP BY product_id, date, price
    QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY count(*) DESC, price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY date) AS run
    FROM daily
)
SELECT product_id, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY product_id ORDER BY min(date)) AS valid_to,
       price, count(*) AS days_observed
FROM runs
GROUP BY product_id, price, run
