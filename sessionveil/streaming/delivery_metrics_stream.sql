SELECT to_timestamp(floor(epoch(sent_at) / 10) * 10) AS window_start,
       count(*) AS sends, count(*) / 10 AS sends_per_second,
       avg(latency_ms) FILTER (isfinite(latency_ms)) AS avg_latency_ms,
       min(latency_ms) FILTER (isfinite(latency_ms)) AS min_latency_ms,
       max(latency_ms) FILTER (isfinite(latency_ms)) AS max_latency_ms
FROM (SELECT DISTINCT ON (message_id) * FROM send_log)
WHERE ok
GROUP BY 1
