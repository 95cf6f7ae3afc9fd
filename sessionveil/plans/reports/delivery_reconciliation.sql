WITH sent AS (
    SELECT DISTINCT ON (message_id) * FROM send_log
), delivered AS (
    SELECT message_id, enqueued_at, count(*) AS copies FROM session_events GROUP BY 1, 2
)
SELECT * FROM (
    SELECT message_id,
           CASE WHEN producer IS NULL THEN 'unlogged'
                WHEN copies > 0 AND ok IS NOT TRUE THEN 'unconfirmed'
                WHEN copies IS NULL AND ok IS NOT TRUE THEN 'failed'
                WHEN copies IS NULL THEN 'lost'
                WHEN copies > 1 THEN 'redelivered' END AS status,
           coalesce(copies, 0) AS deliveries, producer, sent_at, enqueued_at
    FROM sent FULL JOIN delivered USING (message_id)
)
WHERE status IS NOT NULL
