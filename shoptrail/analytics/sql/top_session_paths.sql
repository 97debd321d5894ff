SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, path) AS INTEGER) AS position, path,
       count(*) AS sessions, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ${session_paths}
GROUP BY path
QUALIFY position <= 50
