WITH session_hits AS (
    SELECT arrival_seq, unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_no
    FROM raw_sessions
), entries AS (
    SELECT arrival_seq, hit_no,
           unnest(hit.products) AS entry, generate_subscripts(hit.products, 1) AS entry_no
    FROM session_hits
), trails AS (
    SELECT arrival_seq,
           string_agg(entry.product_action[1], '' ORDER BY hit_no, entry_no) AS trail
    FROM entries
    WHERE entry.product_action IN ('view', 'add', 'checkout', 'purchase')
    GROUP BY 1
)
SELECT coalesce(s.device.device_category, 'unknown') AS device, count(*) AS sessions,
       count(*) FILTER (trail LIKE '%v%') AS viewed,
       count(*) FILTER (regexp_matches(trail, 'v.*a')) AS added,
       count(*) FILTER (regexp_matches(trail, 'v.*a.*c')) AS checked_out,
       count(*) FILTER (regexp_matches(trail, 'v.*a.*c.*p')) AS purchased,
       count(*) FILTER (trail LIKE '%p%') AS any_purchase
FROM raw_sessions s LEFT JOIN trails USING (arrival_seq)
GROUP BY 1
