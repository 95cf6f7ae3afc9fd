WITH used AS (
    SELECT (enqueued_at AT TIME ZONE 'UTC')::DATE AS day, geo.continent,
           coalesce(device.device_category, 'unknown') AS category,
           summary.total_time_on_page AS millis
    FROM session_events
    WHERE visit_date IS NOT NULL AND geo.continent IS NOT NULL
), covered AS (
    SELECT * FROM (SELECT DISTINCT day AS as_of_day FROM used) JOIN used ON day <= as_of_day
)
SELECT as_of_day, 'sessions_by_continent' AS analysis, continent AS group_key,
       count(*) AS sessions, count(*) FILTER (day = as_of_day) AS new_sessions,
       count(*)::DOUBLE AS raw_value
FROM covered GROUP BY as_of_day, continent
UNION ALL
SELECT as_of_day, 'avg_time_by_device', category,
       count(*), count(*) FILTER (day = as_of_day), avg(millis)
FROM covered GROUP BY as_of_day, category
