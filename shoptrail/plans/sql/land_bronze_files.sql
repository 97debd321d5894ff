FROM bronze_redelivered
UNION ALL
FROM bronze_events WHERE run_date NOT IN (SELECT run_date FROM bronze_redelivered)
