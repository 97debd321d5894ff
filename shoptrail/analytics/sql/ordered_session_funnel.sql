SELECT date, count(events) AS sessions, count(*) FILTER (events = 1) AS bounced,
       count(*) FILTER (path LIKE '%page_view%') AS viewed,
       count(*) FILTER (path LIKE '%page_view%click%') AS clicked,
       count(*) FILTER (regexp_matches(path, 'page_view.*click.*add_to_cart')) AS carted,
       count(*) FILTER (regexp_matches(path, 'page_view.*click.*add_to_cart.*purchase'))
           AS purchased
FROM (FROM ${session_paths} UNION ALL BY NAME SELECT date, events FROM ${session_summary})
GROUP BY date
