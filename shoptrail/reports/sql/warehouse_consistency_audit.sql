SELECT *, CASE WHEN user_rows + sales_rows + funnel_rows = 0 THEN 'missing'
               WHEN user_rows = 0 OR funnel_rows = 0 THEN 'partial'
               WHEN units_sold <> purchases THEN 'mismatch' ELSE 'ok' END AS status
FROM (
    SELECT date, (SELECT count(*) FROM wh_daily_active_users u WHERE u.date = t.date) AS user_rows,
           sales_rows, funnel_rows, units_sold, purchases
    FROM ${calendar_totals} t
)
