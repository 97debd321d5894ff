FROM ${product_sales} WHERE date IS NOT NULL
