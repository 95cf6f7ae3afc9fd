WITH lags AS (
    SELECT (enqueued_at AT TIME ZONE 'UTC')::DATE AS enqueued_day,
           floor(epoch(enqueued_at))::BIGINT - split_part(visit_start_time, '.', 1)::BIGINT AS lag
    FROM (SELECT DISTINCT ON (message_id) * FROM session_events)
    WHERE regexp_full_match(visit_start_time, '-?[0-9]{1,15}(\.[0-9]+)?')
)
SELECT enqueued_day, count(*) AS messages, count(*) FILTER (lag < 0) AS early,
       count(*) FILTER (lag > 3600) AS over_hour, count(*) FILTER (lag > 86400) AS over_day,
       list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag,
       list_sort(list(lag))[(count(*) * 99 + 99) // 100] AS p99_lag,
       max(lag) AS max_lag
FROM lags
GROUP BY 1
