-- The warehouse's totals for every date from its first to its last.
WITH stacked AS (
    FROM ${warehouse_rows}
    UNION ALL BY NAME
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM ${warehouse_rows}
)
FROM ${daily_totals}
