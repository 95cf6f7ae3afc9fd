SELECT coalesce(e.device.device_category, 'unknown') AS device,
       avg(summary.total_time_on_page) AS raw_avg_time
FROM session_events e
WHERE visit_date IS NOT NULL AND geo.continent IS NOT NULL
GROUP BY 1
