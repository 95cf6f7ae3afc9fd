SELECT visitor_id, visit_id, message_id, visit_date AS date, geo.continent, geo.country,
       coalesce(e.device.device_category, 'unknown') AS device,
       coalesce(e.device.browser, 'unknown') AS browser,
       coalesce(e.device.operating_system, 'unknown') AS os,
       visit_number, summary.num_pageviews, summary.num_events, summary.total_time_on_page,
       count(*) OVER (PARTITION BY visitor_id, visit_id) AS versions
FROM (SELECT DISTINCT ON (message_id) * FROM session_events) e
WHERE visitor_id IS NOT NULL AND visit_id IS NOT NULL
  AND visit_date IS NOT NULL AND geo.continent IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY visitor_id, visit_id ORDER BY enqueued_at DESC, message_id DESC) = 1
