WITH silver AS (
    SELECT *, price AS amount FROM ${cleaned_events} WHERE date IS NOT NULL
), firsts AS ${first_deliveries}, robots AS (
    WITH events AS (FROM firsts) FROM ${bursts}
), old AS (
    WITH events AS (FROM silver) FROM ${headline_kpis}
), new AS (
    WITH events AS (FROM firsts ANTI JOIN robots USING (user_id)) FROM ${headline_kpis}
)
SELECT date, metric, old.value AS reported, coalesce(new.value, 0) AS adjusted,
       100 * (adjusted - reported) / nullif(abs(reported), 0) AS change_pct
FROM old LEFT JOIN new USING (date, metric)
