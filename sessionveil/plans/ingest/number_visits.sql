SELECT arrival_seq, visitor_id,
       row_number() OVER (PARTITION BY visitor_id ORDER BY arrival_seq) AS visit_number
FROM raw_sessions
