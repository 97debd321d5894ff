SELECT run_date,
       if(status = 'gate_failed' OR run_date IN ('2026-06-19', '2026-06-20', '2026-06-22'), 2, 1)
           AS check_attempts,
       if(run_date = '2026-06-22', 'error', status) AS first_status,
       run_date = '2026-06-22' AS redone, status AS final_status,
       unique_users, total_events, units_sold, revenue, page_views
FROM ${backfill_with_restart}
