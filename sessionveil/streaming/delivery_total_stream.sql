SELECT count(DISTINCT message_id) AS total_sent FROM send_log WHERE ok
