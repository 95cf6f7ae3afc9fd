WITH arrivals AS (
    SELECT arrival_seq, visitor_id, visit_date,
           min(arrival_seq) OVER (PARTITION BY visitor_id, visit_date) AS opened
    FROM raw_sessions
    WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
)
SELECT arrival_seq, visitor_id, visit_date,
       (dense_rank() OVER (PARTITION BY visitor_id ORDER BY opened))::INTEGER AS group_no,
       (rank() OVER (PARTITION BY visitor_id, visit_date ORDER BY arrival_seq))::INTEGER AS row_no
FROM arrivals
QUALIFY group_no <= 3 AND row_no <= 2
