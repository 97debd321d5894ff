SELECT l.line_id, l.run_date,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN count(r.line_id) = 0 THEN 'no_record'
            WHEN count(event_id) = 0 THEN 'missing_event_id' ELSE 'missing_user_id' END AS reason,
       line
FROM bronze_lines l LEFT JOIN ${line_records} r ON r.line_id = l.line_id
GROUP BY l.line_id, l.run_date, line
HAVING count(*) FILTER (event_id IS NOT NULL AND user_id IS NOT NULL) = 0
