-- The users of "events" with twenty or more of them within a minute.
SELECT user_id, max(in_minute) AS peak_events,
       first("timestamp" ORDER BY in_minute DESC, "timestamp") AS peak_start,
       count(*) AS total_events, count(DISTINCT ip_address) AS addresses
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us("timestamp")
                             RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_minute
    FROM events
)
GROUP BY user_id
HAVING peak_events >= 20
