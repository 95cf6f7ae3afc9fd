WITH used AS (
    SELECT coalesce(device.device_category, 'unknown') AS category,
           (enqueued_at AT TIME ZONE 'UTC')::DATE AS refresh_day,
           floor(epoch(enqueued_at) / 30) AS refresh
    FROM session_events
    WHERE visit_date IS NOT NULL AND geo.continent IS NOT NULL
      AND summary.total_time_on_page IS NOT NULL
)
SELECT category AS device, refresh_day, count(*) AS sessions, count(DISTINCT refresh) AS refreshes,
       count(*) FILTER (alone) AS exposed_sessions, avg(alone::INTEGER) AS exposed_share
FROM (SELECT *, count(*) OVER (PARTITION BY category, refresh) = 1 AS alone FROM used)
GROUP BY 1, 2
