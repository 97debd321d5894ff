-- The cleaned events of each run date's latest delivery that has any.
WITH second AS (WITH delivered AS (FROM bronze_redelivered) FROM ${cleaned})
FROM second
UNION ALL
FROM ${cleaned_events} WHERE run_date NOT IN (SELECT run_date FROM second)
