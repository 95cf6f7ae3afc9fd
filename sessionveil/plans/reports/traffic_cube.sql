WITH used AS (
    SELECT geo.continent AS c, coalesce(device.device_category, 'unknown') AS d,
           coalesce(device.browser, 'unknown') AS b, visitor_id, summary
    FROM session_events
    WHERE visit_date IS NOT NULL AND geo.continent IS NOT NULL
)
SELECT ['continent+device+browser', 'continent+device', 'continent+browser', 'continent',
        'device+browser', 'device', 'browser', 'none'][grouping(c, d, b) + 1] AS grouped_by,
       coalesce(c, '(all)') AS continent,
       coalesce(d, '(all)') AS device,
       coalesce(b, '(all)') AS browser,
       count(*) AS sessions, count(DISTINCT visitor_id) AS visitors,
       avg(summary.num_pageviews) AS avg_pages, avg(summary.total_time_on_page) AS avg_time
FROM used
GROUP BY CUBE (c, d, b)
HAVING count(*) > 0
