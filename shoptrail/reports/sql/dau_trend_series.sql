SELECT date, unnest(['unique_users', 'total_events']) AS metric,
       CAST(unnest([unique_users, total_events]) AS BIGINT) AS value, position
FROM (SELECT *, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS position
      FROM wh_daily_active_users)
