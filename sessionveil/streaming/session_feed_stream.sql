WITH session_hits AS (
    SELECT arrival_seq, unnest(hits) AS hit FROM raw_sessions
), summaries AS (
    SELECT arrival_seq, count(*) AS num_hits,
           count(*) FILTER (hit.hit_type = 'PAGE') AS num_pageviews,
           count(*) FILTER (hit.hit_type = 'EVENT') AS num_events,
           sum(CASE WHEN regexp_full_match(hit.hit_time, '-?[0-9]{1,15}(\.[0-9]+)?')
                    THEN split_part(hit.hit_time, '.', 1)::BIGINT END) AS millis,
           sum(len([p FOR p IN hit.products IF p.product_action = 'purchase'])) AS bought
    FROM session_hits
    GROUP BY 1
)
SELECT arrival_seq, visitor_id, visit_id,
       row_number() OVER (PARTITION BY visitor_id ORDER BY arrival_seq) AS visit_number,
       visit_date, geo.continent, geo.city, device.device_category,
       coalesce(num_hits, 0) AS num_hits, coalesce(num_pageviews, 0) AS num_pageviews,
       coalesce(num_events, 0) AS num_events, coalesce(millis, 0)::BIGINT AS total_time_on_page,
       coalesce(bought, 0)::BIGINT AS num_purchases
FROM raw_sessions LEFT JOIN summaries USING (arrival_seq)
