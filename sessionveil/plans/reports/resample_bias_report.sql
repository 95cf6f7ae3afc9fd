WITH flagged AS (
    SELECT coalesce(geo.country, 'unknown') AS country,
           coalesce(geo.city, '') IN ('', '(not set)', 'not available in demo dataset') AS hidden
    FROM raw_sessions
), countries AS (
    SELECT country, count(*) FILTER (NOT hidden) AS with_city,
           count(*) FILTER (hidden) AS without_city
    FROM flagged
    GROUP BY 1
), shares AS (
    SELECT *, (with_city + without_city) / sum(with_city + without_city) OVER () AS source_share,
           0.8 * with_city / nullif(sum(with_city) OVER (), 0)
               + 0.2 * without_city / nullif(sum(without_city) OVER (), 0) AS feed_share
    FROM countries
)
SELECT *, feed_share / source_share AS distortion FROM shares
