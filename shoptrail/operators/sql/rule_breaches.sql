-- One row for each value in "gold" that breaks a column rule of the warehouse.
SELECT run_date, gold_table AS table_name, breach[1] AS column_name, breach[2] AS rule
FROM (
    SELECT run_date, gold_table, unnest([
        if(date IS NULL, ['date', 'not_null'], NULL),
        if(gold_table = 'funnel_metrics' AND device IS NULL, ['device', 'not_null'], NULL),
        if(length(product_id) > 50, ['product_id', 'max_length'], NULL),
        if(length(category) > 50, ['category', 'max_length'], NULL),
        if(length(device) > 20, ['device', 'max_length'], NULL),
        if(unique_users > 2147483647, ['unique_users', 'int_range'], NULL),
        if(total_events > 2147483647, ['total_events', 'int_range'], NULL),
        if(units_sold > 2147483647, ['units_sold', 'int_range'], NULL),
        if(page_views > 2147483647, ['page_views', 'int_range'], NULL),
        if(clicks > 2147483647, ['clicks', 'int_range'], NULL),
        if(adds_to_cart > 2147483647, ['adds_to_cart', 'int_range'], NULL),
        if(purchases > 2147483647, ['purchases', 'int_range'], NULL)
    ]) AS breach
    FROM gold
)
WHERE breach IS NOT NULL
