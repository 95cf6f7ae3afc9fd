WITH pairs AS (
    SELECT visit_date, count(*) AS r, count(*) OVER (PARTITION BY visitor_id) AS g
    FROM session_events
    WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY visitor_id, visit_date
), limits AS (
    SELECT max_groups, unnest([1, 2, 5, 20]) AS max_rows
    FROM (SELECT unnest([1, 2, 4, 8]) AS max_groups)
), days AS (
    SELECT max_groups, max_rows, sum(r) AS total,
           sum(least(r, max_rows) * least(1, max_groups / g)) AS kept
    FROM (SELECT *, unnest([1, 2, 5, 20]) AS max_rows
          FROM (SELECT *, unnest([1, 2, 4, 8]) AS max_groups FROM pairs))
    GROUP BY max_groups, max_rows, visit_date
)
SELECT max_groups, max_rows, coalesce(sum(kept), 0) AS expected_kept,
       sum(kept) / sum(total) AS kept_share,
       sqrt(2) * max_groups * max_rows / 2.5 AS noise_std,
       sqrt(avg((total - kept) ** 2) + noise_std ** 2) AS rmse
FROM limits LEFT JOIN days USING (max_groups, max_rows)
GROUP BY max_groups, max_rows
