SELECT visit_date AS date, geo.continent, geo.country,
       coalesce(e.device.device_category, 'unknown') AS device,
       coalesce(e.device.browser, 'unknown') AS browser,
       coalesce(e.device.operating_system, 'unknown') AS os,
       visit_number, summary.num_pageviews, summary.num_events, summary.total_time_on_page
FROM session_events e
WHERE visit_date IS NOT NULL AND geo.continent IS NOT NULL
