WITH silver AS ${cleaned_lines}, gold AS ${gold}, verdicts AS ${day_verdicts}, stacked AS (
    SELECT gold.* FROM gold JOIN verdicts USING (run_date)
    WHERE status = 'published' AND date = run_date
    UNION ALL BY NAME
    SELECT run_date AS date FROM verdicts
)
SELECT verdicts.*, unique_users, total_events, units_sold, revenue, page_views
FROM verdicts JOIN ${daily_totals} ON date = run_date
