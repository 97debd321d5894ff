SELECT CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS position,
       strftime(date, '%Y-%m-%d') AS date
FROM wh_daily_active_users
