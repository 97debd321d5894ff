-- The totals of the gold of "silver", for each run date of the raw lines.
WITH stacked AS (
    SELECT * REPLACE (run_date AS date) FROM ${gold}
    UNION ALL BY NAME
    SELECT DISTINCT run_date AS date FROM bronze_lines
)
SELECT * RENAME (date AS run_date) FROM ${daily_totals}
