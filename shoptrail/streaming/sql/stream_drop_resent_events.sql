SELECT DISTINCT * EXCLUDE (run_date, date)
FROM ${cleaned_events}
WHERE run_date - date BETWEEN 0 AND 2
