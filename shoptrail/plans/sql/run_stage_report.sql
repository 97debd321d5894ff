-- The stages as they end without errors. A failed check is tried once more.
WITH silver AS ${cleaned_lines}, gold AS ${gold}, sizes AS (
    SELECT run_date, count(*) AS gold_rows,
           count(*) FILTER (date IS DISTINCT FROM run_date) AS late_rows
    FROM gold GROUP BY run_date
), stages AS (
    SELECT run_date, passed, unnest([1, 2, 3, 4]) AS stage_order,
           unnest(['silver', 'gate', 'gold', 'publish']) AS stage,
           unnest([true, passed, true, status = 'published']) AS succeeded,
           unnest([g.silver_count || ' rows from ' || g.bronze_count || ' lines',
                   reason,
                   gold_rows || ' rows',
                   if(status = 'published', late_rows || ' late rows left out',
                      'a warehouse rule is broken')]) AS detail
    FROM ${retention_gate} g JOIN ${day_verdicts} USING (run_date) LEFT JOIN sizes USING (run_date)
)
SELECT run_date, stage_order, stage,
       CASE WHEN NOT ran THEN 'blocked' WHEN succeeded THEN 'succeeded'
            ELSE 'failed' END AS outcome,
       CASE WHEN NOT ran THEN 0 WHEN stage = 'gate' AND NOT passed THEN 2 ELSE 1 END AS attempts,
       if(ran, detail, NULL) AS detail
FROM (SELECT *, passed OR stage_order <= 2 AS ran FROM stages)
