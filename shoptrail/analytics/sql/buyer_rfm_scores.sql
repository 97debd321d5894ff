SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER)
           AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER)
           AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER)
           AS monetary_score
FROM (
    SELECT user_id, max("timestamp") AS last_purchase, count(*) AS purchases,
           round(sum(amount), 2) AS revenue
    FROM ${timed_events}
    WHERE event_type = 'purchase'
    GROUP BY user_id
)
