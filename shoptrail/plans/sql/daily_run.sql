WITH silver AS ${cleaned_lines}, gold AS ${gold}, loaded AS (
    SELECT gold.* FROM gold JOIN ${day_verdicts} USING (run_date)
    WHERE status = 'published' AND run_date = DATE '2026-06-19' AND date = run_date
), stacked AS (
    FROM loaded
    UNION ALL BY NAME
    FROM ${warehouse_rows} ANTI JOIN loaded USING (gold_table, date)
)
FROM ${daily_totals}
