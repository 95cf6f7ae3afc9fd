WITH session_hits AS (
    SELECT arrival_seq, hit.hit_type,
           CASE WHEN regexp_full_match(hit.hit_time, '-?[0-9]{1,15}(\.[0-9]+)?')
                THEN split_part(hit.hit_time, '.', 1)::BIGINT END AS millis
    FROM (SELECT arrival_seq, unnest(hits) AS hit FROM raw_sessions)
), per_session AS (
    SELECT arrival_seq, coalesce(device.device_category, 'unknown') AS category,
           count(*) FILTER (hit_type = 'PAGE') AS pages,
           max(millis) - min(millis) AS duration, sum(millis) AS summed
    FROM raw_sessions LEFT JOIN session_hits USING (arrival_seq)
    GROUP BY 1, 2
)
SELECT category AS device, count(*) AS sessions, count(*) FILTER (pages = 1) AS bounces,
       count(duration) AS timed_sessions, avg(duration) AS avg_duration,
       avg(summed) AS avg_summed_time,
       list_sort(list(duration))[(count(duration) + 1) // 2] AS median_duration
FROM per_session
GROUP BY 1
