WITH used AS (
    SELECT visitor_id, visit_date FROM session_events
    WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
), amounts AS (
    SELECT 'rows_per_visitor' AS measure, count(*) AS amount FROM used GROUP BY visitor_id
    UNION ALL
    SELECT 'groups_per_visitor', count(DISTINCT visit_date) FROM used GROUP BY visitor_id
    UNION ALL
    SELECT 'rows_per_visitor_group', count(*) FROM used GROUP BY visitor_id, visit_date
    UNION ALL
    SELECT 'visitors_per_group', count(DISTINCT visitor_id) FROM used GROUP BY visit_date
)
SELECT measure, amount, count(*) AS frequency, cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY measure ORDER BY amount) AS cumulative_share
      FROM amounts)
GROUP BY measure, amount, cumulative_share
