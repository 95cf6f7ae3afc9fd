SELECT arrival_seq, geo.city,
       coalesce(geo.city, '') NOT IN ('', '(not set)', 'not available in demo dataset') AS has_city
FROM raw_sessions
