-- The earliest delivered row of each event id in "silver".
SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
FROM silver
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY run_date, "timestamp" NULLS LAST, user_id, event_type NULLS LAST, product_id, category,
             price, device NULLS LAST, ip_address NULLS LAST) = 1
