WITH timed AS (
    SELECT arrival_seq, split_part(hit.hit_time, '.', 1)::BIGINT AS millis
    FROM (SELECT arrival_seq, unnest(hits) AS hit FROM raw_sessions)
    WHERE regexp_full_match(hit.hit_time, '-?[0-9]{1,15}(\.[0-9]+)?')
)
SELECT arrival_seq, coalesce(sum(millis), 0)::BIGINT AS total_time_on_page
FROM raw_sessions LEFT JOIN timed USING (arrival_seq)
GROUP BY ALL
