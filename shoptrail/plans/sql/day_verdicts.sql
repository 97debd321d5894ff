-- How the daily run ends for each run date of the raw lines, given their "gold".
SELECT run_date,
       CASE WHEN NOT passed THEN 'gate_failed'
            WHEN run_date IN ${rejected_run_dates} THEN 'rejected' ELSE 'published' END AS status,
       bronze_count, silver_count
FROM ${retention_gate}
