WITH RECURSIVE chance AS (
    SELECT unnest([0.1, 0.5, 1, 2, 5])::DOUBLE AS epsilon, 0::BIGINT AS n, 0::DOUBLE AS p
    UNION ALL
    SELECT epsilon, n + 1,
           least(exp(epsilon / 2) * p + 1e-6, 1 - exp(-epsilon / 2) * (1 - p - 1e-6), 1)
    FROM chance
    WHERE p < 1
), sizes AS (
    SELECT count(*) AS n FROM session_events
    WHERE geo.country IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY geo.country, visit_date
), at_risk AS (
    SELECT epsilon, max(chance.n) AS certain_from,
           coalesce(sum(1 - p) FILTER (sizes.n IS NOT NULL), 0) AS groups_withheld,
           coalesce(sum(sizes.n * (1 - p)), 0) AS rows_withheld
    FROM chance LEFT JOIN sizes ON chance.n = sizes.n
    GROUP BY 1
)
SELECT epsilon, (SELECT count(*) FROM sizes) AS num_groups,
       (SELECT count(*) FROM sizes) - groups_withheld AS expected_released,
       rows_withheld AS expected_rows_withheld, certain_from
FROM at_risk
