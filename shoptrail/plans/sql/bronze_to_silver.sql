SELECT * EXCLUDE (run_date, date), CAST(hour("timestamp") AS INTEGER) AS hour,
       ${session_id} AS session_id,
       strftime(run_date, '%Y') AS year, strftime(run_date, '%m') AS month,
       strftime(run_date, '%d') AS day
FROM ${cleaned_lines}
