WITH entries AS (
    SELECT DISTINCT visitor_id, visit_id, unit.sku
    FROM (SELECT visitor_id, visit_id, unnest(purchases) AS unit FROM session_events)
    WHERE visitor_id IS NOT NULL AND visit_id IS NOT NULL AND unit.sku IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS holding FROM entries
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets,
       a.holding AS baskets_a, b.holding AS baskets_b,
       count(*) * (SELECT count(DISTINCT (visitor_id, visit_id)) FROM entries)
           / (a.holding * b.holding) AS lift
FROM counted a JOIN counted b USING (visitor_id, visit_id)
WHERE a.sku < b.sku
GROUP BY a.sku, b.sku, a.holding, b.holding
HAVING count(*) >= 3
