WITH products AS (
    SELECT country, unit.sku, count(*) AS units, count(DISTINCT visitor_id) AS buyers
    FROM (SELECT geo.country, visitor_id, unnest(purchases) AS unit
          FROM (SELECT DISTINCT ON (message_id) * FROM session_events))
    WHERE country IS NOT NULL AND unit.sku IS NOT NULL
    GROUP BY 1, 2
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY units DESC, sku))::INTEGER AS "position",
       sku, units, buyers, units / sum(units) OVER (PARTITION BY country) AS unit_share
FROM products
QUALIFY "position" <= 5
