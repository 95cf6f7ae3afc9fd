WITH history AS (
    SELECT *, epoch_us(enqueued_at) - lag(epoch_us(enqueued_at))
                  OVER (PARTITION BY visitor_id ORDER BY enqueued_at) AS gap
    FROM (SELECT DISTINCT ON (message_id) * FROM session_events)
    WHERE visitor_id IS NOT NULL
), favourite AS (
    SELECT visitor_id, device.device_category AS main_device
    FROM history
    WHERE device.device_category IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY count(*) DESC, main_device) = 1
)
SELECT visitor_id, count(*) AS messages, count(DISTINCT visit_id) AS sessions,
       count(DISTINCT geo.country) AS countries,
       min(enqueued_at) AS first_seen, max(enqueued_at) AS last_seen, main_device,
       coalesce(sum(summary.total_time_on_page), 0)::BIGINT AS total_time,
       coalesce(sum(list_count(history.purchases)), 0)::BIGINT AS purchases,
       max(gap) // 1000000 AS longest_gap_seconds
FROM history LEFT JOIN favourite USING (visitor_id)
GROUP BY visitor_id, main_device
