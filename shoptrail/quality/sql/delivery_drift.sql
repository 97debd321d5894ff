WITH cells AS (
    SELECT run_date, unnest(['event_type', 'device', 'category']) AS field,
           unnest([event_type, device, category]) AS value
    FROM ${identified_events}
), counts AS (
    SELECT d.run_date, field, count(*) FILTER (c.run_date = d.run_date) AS today,
           count(*) FILTER (c.run_date < d.run_date) AS earlier
    FROM (SELECT DISTINCT run_date FROM cells) d
    JOIN cells c ON c.run_date BETWEEN d.run_date - 7 AND d.run_date
    GROUP BY d.run_date, field, value
), shares AS (
    SELECT *, CAST(sum(today) OVER delivery AS BIGINT) AS events,
           CAST(sum(earlier) OVER delivery AS BIGINT) AS baseline_events,
           greatest(today / events, 1e-4) AS seen,
           greatest(earlier / baseline_events, 1e-4) AS expected
    FROM counts
    WINDOW delivery AS (PARTITION BY run_date, field)
)
SELECT run_date, field, events, baseline_events,
       sum((seen - expected) * ln(seen / expected)) AS stability_index,
       50 * sum(abs(today / events - earlier / baseline_events)) AS moved_pct,
       stability_index >= 0.25 AS drifted
FROM shares
WHERE events > 0 AND baseline_events > 0
GROUP BY run_date, field, events, baseline_events
