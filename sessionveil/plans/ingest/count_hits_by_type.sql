WITH session_hits AS (SELECT arrival_seq, unnest(hits) AS hit, true AS present FROM raw_sessions)
SELECT arrival_seq,
       count(present) AS num_hits,
       count(*) FILTER (hit.hit_type = 'PAGE') AS num_pageviews,
       count(*) FILTER (hit.hit_type = 'EVENT') AS num_events
FROM raw_sessions LEFT JOIN session_hits USING (arrival_seq)
GROUP BY ALL
