WITH delivered AS (FROM bronze_redelivered) FROM ${replaced_sales}
