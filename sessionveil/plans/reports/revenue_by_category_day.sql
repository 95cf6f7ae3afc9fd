WITH bought AS (
    SELECT visit_date, visitor_id, coalesce(unit.category, 'unknown') AS category,
           CASE WHEN regexp_full_match(unit.price, '-?[0-9]{1,15}(\.[0-9]+)?')
                THEN split_part(unit.price, '.', 1)::BIGINT END AS price
    FROM (SELECT visit_date, visitor_id, unnest(purchases) AS unit
          FROM (SELECT DISTINCT ON (message_id) * FROM session_events))
    WHERE visit_date IS NOT NULL AND unit IS NOT NULL
)
SELECT visit_date, category, count(*) AS units, count(*) - count(price) AS unpriced_units,
       coalesce(sum(price), 0)::BIGINT AS revenue_micros, count(DISTINCT visitor_id) AS buyers
FROM bought
GROUP BY 1, 2
