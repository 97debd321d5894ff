WITH old AS (
    FROM bronze_events
    WHERE event_id IS NOT NULL AND run_date IN (SELECT run_date FROM bronze_redelivered)
), new AS (
    FROM bronze_redelivered WHERE event_id IS NOT NULL
), differing AS (
    SELECT DISTINCT run_date, event_id
    FROM ((FROM old EXCEPT FROM new) UNION ALL (FROM new EXCEPT FROM old))
), counted AS (
    SELECT *,
           (SELECT count(*) FROM old WHERE run_date = d.run_date AND event_id = d.event_id)
               AS old_rows,
           (SELECT count(*) FROM new WHERE run_date = d.run_date AND event_id = d.event_id)
               AS new_rows
    FROM differing d
)
SELECT run_date, event_id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
            ELSE 'changed' END AS change,
       old_rows, new_rows
FROM counted
