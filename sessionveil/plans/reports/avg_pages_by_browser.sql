SELECT coalesce(device.browser, 'unknown') AS browser, count(*) AS sessions,
       avg(summary.num_pageviews) AS raw_avg_pages
FROM session_events
WHERE visit_date IS NOT NULL AND geo.continent IS NOT NULL
GROUP BY 1
