SELECT file_path, (modified_at AT TIME ZONE 'UTC')::DATE AS landed_day, modified_at,
       strlen(file_text) AS content_bytes, sha256(file_text) AS content_sha256
FROM bronze_files
WHERE starts_with(file_path, 'events/')
