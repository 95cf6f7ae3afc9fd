WITH per_visitor AS (
    SELECT count(*) AS visits FROM session_events
    WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL AND geo.continent IS NOT NULL
    GROUP BY visitor_id
), powers AS (
    SELECT 1::BIGINT << k AS up_to FROM range(62) exponents(k)
)
SELECT up_to, count(*) AS visitors, sum(visits)::BIGINT AS sessions,
       max(visits) * 10::DOUBLE AS worst_epsilon,
       sum(visits) / (SELECT sum(visits) FROM per_visitor) AS session_share
FROM per_visitor JOIN powers ON visits <= up_to AND 2 * visits > up_to
GROUP BY 1
