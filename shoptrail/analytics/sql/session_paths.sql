-- Each session's path through the funnel, with neighbours of one type collapsed.
WITH steps AS (
    SELECT *, list_position(['page_view', 'click', 'add_to_cart', 'purchase'], event_type) AS stage
    FROM ${timed_events}
    WHERE stage > 0
    QUALIFY event_type IS DISTINCT FROM
        lag(event_type) OVER (PARTITION BY user_id, ip_address, date ORDER BY "timestamp", stage)
)
SELECT date, string_agg(event_type, '>' ORDER BY "timestamp", stage) AS path
FROM steps
GROUP BY user_id, ip_address, date
