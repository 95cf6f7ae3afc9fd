WITH paused AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at))
                  OVER (PARTITION BY producer ORDER BY sent_at) > 5000000 AS after_pause
    FROM (SELECT DISTINCT ON (message_id) * FROM send_log)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY producer ORDER BY sent_at) AS burst
    FROM paused
)
SELECT producer, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(*) AS sends, count(*) FILTER (NOT ok) AS failures
FROM numbered
GROUP BY producer, burst
