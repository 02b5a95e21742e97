WITH ticks AS (
    SELECT event_id, received_at, strftime(timezone('UTC', received_at), '%Y%m%d') AS ver_date
    FROM object_events
    WHERE event_source = 'schedule'
), buckets AS (
    SELECT DISTINCT bucket FROM feed_files
), found AS (
    SELECT t.event_id, b.bucket, f.file_id,
           row_number() OVER (PARTITION BY t.event_id, b.bucket ORDER BY f.uploaded_at DESC, f.file_id DESC) AS rn
    FROM ticks t CROSS JOIN buckets b
    JOIN feed_files f
      ON f.bucket = b.bucket AND f.object_key = 'sns_advertisement_' || t.ver_date || '.csv'
     AND f.uploaded_at <= t.received_at
)
SELECT t.event_id, b.bucket, t.ver_date, f.file_id, f.file_id IS NOT NULL AS found
FROM ticks t CROSS JOIN buckets b
LEFT JOIN found f ON f.event_id = t.event_id AND f.bucket = b.bucket AND f.rn = 1
