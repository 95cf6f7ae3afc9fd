WITH charged AS (
    SELECT * FROM release_requests
    WHERE epsilon > 0 AND delta >= 0 AND delta < 1
    QUALIFY row_number() OVER (
        PARTITION BY account, run_id, analysis ORDER BY requested_at, request_id) = 1
), days AS (
    SELECT account, (requested_at AT TIME ZONE 'UTC')::DATE AS spend_day, count(*) AS releases,
           sum(epsilon)::DECIMAL(20, 3) AS epsilon_spent,
           sum(delta)::DECIMAL(24, 12) AS delta_spent
    FROM charged
    GROUP BY 1, 2
), totals AS (
    SELECT *, (sum(epsilon_spent) OVER to_date)::DECIMAL(20, 3) AS epsilon_total,
           (sum(delta_spent) OVER to_date)::DECIMAL(24, 12) AS delta_total
    FROM days
    WINDOW to_date AS (PARTITION BY account ORDER BY spend_day)
)
SELECT *, epsilon_total > 100 OR delta_total > 0.00003 AS over_budget FROM totals
