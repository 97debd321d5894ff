SELECT date, unique_users, total_events FROM wh_daily_active_users ORDER BY date
