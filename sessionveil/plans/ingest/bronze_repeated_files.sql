SELECT sha256(file_text) AS content_sha256, count(*) AS copies,
       first(file_path ORDER BY modified_at, file_path) AS first_path,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM bronze_files
WHERE starts_with(file_path, 'events/') AND file_text IS NOT NULL
GROUP BY file_text
HAVING count(*) > 1
