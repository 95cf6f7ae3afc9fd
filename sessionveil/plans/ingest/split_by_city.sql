SELECT coalesce(geo.city, '') NOT IN ('', '(not set)', 'not available in demo dataset') AS has_city,
       count(*) AS sessions
FROM raw_sessions
GROUP BY ALL
