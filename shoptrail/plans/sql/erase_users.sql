WITH erased AS (
    SELECT DISTINCT user_id FROM erasure_requests WHERE user_id != ''
), decoded AS (
    SELECT line_id, count(*) AS records, count(*) FILTER (user_id IN (FROM erased)) AS hits
    FROM ${line_records} GROUP BY line_id HAVING count(user_id) > 0
), quoting AS (
    SELECT line_id
    FROM (SELECT line_id, unnest(string_split(line, '"')[2:-2]) AS user_id FROM bronze_lines)
    SEMI JOIN erased USING (user_id)
), fates AS (
    SELECT run_date, count(*) AS lines,
           count(*) FILTER (coalesce(hits = records, line_id IN (FROM quoting))) AS lines_removed,
           count(*) FILTER (hits BETWEEN 1 AND records - 1) AS lines_rewritten
    FROM bronze_lines LEFT JOIN decoded USING (line_id) GROUP BY run_date
), silver AS (
    FROM ${cleaned_lines} ANTI JOIN erased USING (user_id)
)
SELECT run_date, lines_removed, lines_rewritten, earlier.silver_count - total_events AS silver_removed,
       lines - lines_removed AS bronze_count, total_events AS silver_count,
       totals.* EXCLUDE (run_date)
FROM fates JOIN ${retention_gate} earlier USING (run_date) JOIN ${gold_totals} totals USING (run_date)
