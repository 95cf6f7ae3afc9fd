WITH used AS (
    SELECT visitor_id,
           dense_rank() OVER (ORDER BY visit_date, geo.continent, geo.country,
                                       coalesce(device.device_category, 'unknown'),
                                       coalesce(device.browser, 'unknown'),
                                       coalesce(device.operating_system, 'unknown')) AS class
    FROM session_events
    WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL AND geo.continent IS NOT NULL
), sizes AS (
    SELECT class, least(count(DISTINCT visitor_id), 10)::INTEGER AS k FROM used GROUP BY 1
)
SELECT k, count(DISTINCT class) AS classes, count(*) AS sessions,
       count(DISTINCT visitor_id) AS visitors,
       count(*) / (SELECT count(*) FROM used) AS session_share
FROM used JOIN sizes USING (class)
GROUP BY 1
