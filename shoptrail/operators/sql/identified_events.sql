-- First deliveries with both ids, their instant and their date. No defaults are filled in.
SELECT *, CAST("timestamp" AS DATE) AS date,
       CASE WHEN price IS NULL OR isnan(price) THEN 0 ELSE price END AS amount
FROM (
    SELECT * REPLACE (${instant} AS "timestamp")
    FROM bronze_events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL
)
