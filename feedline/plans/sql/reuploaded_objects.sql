SELECT bucket, object_key, version, file_id, uploaded_at, changed
FROM (
    SELECT bucket, object_key, file_id, uploaded_at,
           CAST(row_number() OVER w AS INTEGER) AS version,
           CASE WHEN row_number() OVER w = 1 THEN NULL ELSE content <> lag(content) OVER w END AS changed,
           count(*) OVER (PARTITION BY bucket, object_key) AS versions
    FROM feed_files
    WINDOW w AS (PARTITION BY bucket, object_key ORDER BY uploaded_at, file_id)
)
WHERE versions >= 2
