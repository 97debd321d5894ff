WITH lost AS (
    FROM ${kept_per_line} WHERE kept = 0
), recovered AS (
    SELECT * REPLACE (coalesce(user_id, record ->> 'userId') AS user_id)
    FROM ${line_records} SEMI JOIN lost USING (line_id)
    WHERE event_id IS NOT NULL AND coalesce(user_id, record ->> 'userId') IS NOT NULL
), silver AS (
    WITH delivered AS (FROM ${line_records} UNION ALL FROM recovered) FROM ${cleaned}
), fates AS (
    SELECT run_date, count(*) FILTER (line_id IN (SELECT line_id FROM recovered)) AS lines_recovered,
           count(*) FILTER (kept = 0) AS lines_lost
    FROM ${kept_per_line} GROUP BY run_date
)
SELECT run_date, lines_recovered, lines_lost - lines_recovered AS lines_quarantined,
       silver_count AS silver_before, total_events AS silver_after, passed AS passed_before,
       100 * total_events >= 95 * bronze_count AS passed_after,
       unique_users, total_events, units_sold, revenue, page_views
FROM fates JOIN ${retention_gate} USING (run_date) JOIN ${gold_totals} USING (run_date)
