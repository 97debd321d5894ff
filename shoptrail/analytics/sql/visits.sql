-- The visits of the rows in "events".
WITH gaps AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS gap
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit
    FROM gaps
)
SELECT user_id, CAST(visit AS INTEGER) AS visit_number, min("timestamp") AS started_at,
       max("timestamp") AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT device) AS devices
FROM numbered
GROUP BY user_id, visit
