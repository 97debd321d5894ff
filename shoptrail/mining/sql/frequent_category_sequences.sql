WITH RECURSIVE views AS (
    SELECT dense_rank() OVER (ORDER BY user_id, ip_address, date) AS session, "timestamp", category
    FROM ${timed_events}
    WHERE event_type = 'page_view' AND category IS NOT NULL
), contained AS (
    SELECT session, [category] AS categories, min("timestamp") AS ended FROM views GROUP BY ALL
    UNION ALL
    SELECT session, list_append(categories, category), min("timestamp")
    FROM contained JOIN views USING (session)
    WHERE "timestamp" > ended AND len(categories) < 4
    GROUP BY ALL
)
SELECT categories, count(*) AS sessions, count(*) / (SELECT max(session) FROM views) AS support
FROM contained
WHERE len(categories) > 1
GROUP BY categories
HAVING count(*) >= 5 AND 200 * count(*) >= (SELECT max(session) FROM views)
