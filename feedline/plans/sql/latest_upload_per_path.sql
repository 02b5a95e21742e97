SELECT bucket, object_key, file_id, uploaded_at, size_bytes, versions
FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, object_key ORDER BY uploaded_at DESC, file_id DESC) AS rn,
           count(*) OVER (PARTITION BY bucket, object_key) AS versions
    FROM feed_files
)
WHERE rn = 1
