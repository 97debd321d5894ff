WITH old AS (
    WITH events AS (
        FROM ${timed_events}
        WHERE date = run_date AND run_date IN (SELECT run_date FROM bronze_redelivered)
    )
    FROM ${headline_kpis}
), new AS (
    WITH delivered AS (FROM bronze_redelivered),
         events AS (SELECT *, price AS amount FROM ${cleaned} WHERE date = run_date)
    FROM ${headline_kpis}
)
SELECT date, metric, coalesce(old.value, 0) AS delivered, coalesce(new.value, 0) AS redelivered,
       100 * (redelivered - delivered) / nullif(abs(delivered), 0) AS change_pct
FROM old FULL JOIN new USING (date, metric)
