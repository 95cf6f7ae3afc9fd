WITH ordered AS (
    SELECT message_id, visitor_id, visit_number,
           lag(visit_number, 1, 0)
               OVER (PARTITION BY visitor_id ORDER BY message_id) AS previous_number
    FROM (SELECT DISTINCT ON (message_id) * FROM session_events)
    WHERE visitor_id IS NOT NULL AND visit_number IS NOT NULL
)
SELECT *, if(visit_number > previous_number + 1, 'gap', 'reset') AS finding,
       greatest(visit_number - previous_number - 1, 0) AS missing
FROM ordered
WHERE visit_number <> previous_number + 1
