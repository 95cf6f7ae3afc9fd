WITH session_hits AS (
    SELECT arrival_seq, visitor_id, unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_no
    FROM raw_sessions
), entries AS (
    SELECT arrival_seq, visitor_id, hit_no,
           unnest(hit.products) AS entry, generate_subscripts(hit.products, 1) AS entry_no
    FROM session_hits
)
SELECT arrival_seq,
       row_number() OVER (PARTITION BY arrival_seq ORDER BY hit_no, entry_no) AS purchase_no,
       visitor_id, entry.product_name, entry.product_sku AS sku,
       entry.product_category AS category, entry.product_price AS price
FROM entries
WHERE entry.product_action = 'purchase'
