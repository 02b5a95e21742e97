WITH flat AS (
    SELECT r.bucket AS bucket, url_decode(replace(r.object_key, '+', ' ')) AS object_key,
           r.event_time AS event_time, position
    FROM (
        SELECT unnest(records) AS r, generate_subscripts(records, 1) AS position
        FROM object_events
        WHERE event_source = 'storage'
    )
), matched AS (
    SELECT f.file_id, max(CASE WHEN e.position = 1 THEN 1 ELSE 0 END) AS first_hit, count(e.position) AS hits
    FROM feed_files f
    LEFT JOIN flat e ON e.bucket = f.bucket AND e.object_key = f.object_key AND e.event_time = f.uploaded_at
    GROUP BY f.file_id
)
SELECT f.file_id, f.bucket, f.object_key, f.uploaded_at,
       CASE WHEN m.hits > 0 THEN 'later_record' ELSE 'no_event' END AS reason
FROM feed_files f JOIN matched m USING (file_id)
WHERE m.first_hit = 0
