-- The four headline KPIs of each date in "events".
SELECT date, unnest(['active_users', 'purchases', 'revenue', 'conversion_pct']) AS metric,
       unnest([users, bought, revenue, if(viewed = 0, 0, 100 * bought / viewed)]) AS value
FROM (
    SELECT date, count(DISTINCT user_id) AS users,
           count(*) FILTER (event_type = 'purchase') AS bought,
           count(*) FILTER (event_type = 'page_view') AS viewed,
           round(sum(if(event_type = 'purchase', amount, 0)), 2) AS revenue
    FROM events
    GROUP BY date
)
