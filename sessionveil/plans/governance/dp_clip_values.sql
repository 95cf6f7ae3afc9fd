WITH used AS (
    SELECT coalesce(device.device_category, 'unknown') AS category,
           summary.total_time_on_page AS millis,
           if(millis IS NULL, NULL, least(greatest(millis, 0), 600000)) AS clipped
    FROM session_events
    WHERE visit_date IS NOT NULL AND geo.continent IS NOT NULL
)
SELECT category AS device, count(*) - count(millis) AS dropped, count(millis) AS contributions,
       count(*) FILTER (millis < 0) AS below, count(*) FILTER (millis > 600000) AS above,
       avg(millis) AS raw_avg_time, coalesce(sum(clipped), 0)::BIGINT AS clipped_sum,
       avg(clipped) AS clipped_avg_time
FROM used
GROUP BY 1
