SELECT coalesce(e.device.device_category, 'unknown') AS device,
       least(greatest(summary.total_time_on_page, 0), 600000) AS clipped_time
FROM session_events e
WHERE visit_date IS NOT NULL AND geo.continent IS NOT NULL
  AND summary.total_time_on_page IS NOT NULL
