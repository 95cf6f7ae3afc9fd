WITH active AS (
    SELECT DISTINCT visitor_id,
           date_trunc('week', try_strptime(visit_date, '%Y%m%d'))::DATE AS week
    FROM session_events
    WHERE visitor_id IS NOT NULL AND regexp_full_match(visit_date, '[0-9]{8}')
      AND NOT starts_with(visit_date, '0000') AND try_strptime(visit_date, '%Y%m%d') IS NOT NULL
), cohorts AS (
    SELECT visitor_id, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active
    GROUP BY 1
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS visitors,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (visitor_id)
GROUP BY cohort_week, weeks_later, cohort_size
