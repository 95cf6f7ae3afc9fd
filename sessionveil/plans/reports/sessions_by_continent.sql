SELECT geo.continent, count(*) AS raw_count
FROM session_events
WHERE visit_date IS NOT NULL AND geo.continent IS NOT NULL
GROUP BY 1
