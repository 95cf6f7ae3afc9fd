WITH started AS (
    SELECT geo.continent, summary, enqueued_at,
           CASE WHEN regexp_full_match(visit_start_time, '-?[0-9]{1,15}(\.[0-9]+)?')
                THEN split_part(visit_start_time, '.', 1)::BIGINT END AS began
    FROM (SELECT DISTINCT ON (message_id) * FROM session_events)
), used AS (
    SELECT *, epoch_us(enqueued_at) > (began + 86400) * 1000000 AS late
    FROM started
    WHERE continent IS NOT NULL AND began BETWEEN 0 AND 4000000000
)
SELECT to_timestamp(began // 3600 * 3600) AS hour_start, continent,
       count(*) FILTER (NOT late) AS sessions, count(*) FILTER (late) AS late_sessions,
       coalesce(sum(summary.num_pageviews) FILTER (NOT late), 0)::BIGINT AS pageviews,
       coalesce(sum(summary.total_time_on_page) FILTER (NOT late), 0)::BIGINT AS total_time
FROM used
GROUP BY 1, 2
