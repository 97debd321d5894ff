WITH silver AS (FROM ${cleaned_lines} WHERE run_date = DATE '2026-06-19'), stacked AS ${gold}
FROM ${daily_totals}
