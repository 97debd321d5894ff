-- The first deliveries as silver keeps them.
WITH delivered AS (FROM bronze_events) FROM ${cleaned}
