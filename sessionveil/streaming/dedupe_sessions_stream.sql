SELECT message_id, visitor_id, visit_id, enqueued_at, visit_number, summary.total_time_on_page
FROM (SELECT DISTINCT ON (message_id) * FROM session_events)
QUALIFY visitor_id IS NULL OR visit_id IS NULL
     OR message_id = min(message_id) OVER (PARTITION BY visitor_id, visit_id)
