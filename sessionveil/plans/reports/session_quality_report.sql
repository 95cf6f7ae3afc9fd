SELECT (enqueued_at AT TIME ZONE 'UTC')::DATE AS enqueued_day,
       count(*) AS deliveries,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (visit_date IS NULL) AS null_date,
       count(DISTINCT message_id) FILTER (
           visit_date IS NOT NULL
           AND (NOT regexp_full_match(visit_date, '[0-9]{8}') OR starts_with(visit_date, '0000')
                OR try_strptime(visit_date, '%Y%m%d') IS NULL)) AS bad_date,
       count(DISTINCT message_id) FILTER (geo.continent IS NULL) AS null_continent,
       count(DISTINCT message_id) FILTER (
           geo.country IS NOT NULL
           AND geo.country NOT IN (SELECT country FROM geo_countries)) AS unlisted_country,
       count(DISTINCT message_id) FILTER (
           coalesce(geo.city, '') IN ('', '(not set)', 'not available in demo dataset')) AS no_city,
       count(DISTINCT message_id) FILTER (summary.total_time_on_page IS NULL) AS null_time,
       count(DISTINCT message_id) FILTER (
           summary.total_time_on_page NOT BETWEEN 0 AND 600000) AS time_out_of_bounds
FROM session_events
GROUP BY 1
