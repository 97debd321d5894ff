WITH windowed AS (
    SELECT product_id, date_trunc('hour', "timestamp") - to_hours(unnest(range(6))) AS window_start
    FROM ${punctual_events}
    WHERE event_type = 'page_view' AND product_id IS NOT NULL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)
            AS INTEGER) AS position,
       product_id, count(*) AS page_views
FROM windowed
GROUP BY window_start, product_id
QUALIFY position <= 5
