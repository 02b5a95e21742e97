WITH runs AS (
    SELECT run_id, input_bucket, ver_date, requested_at
    FROM job_runs
    WHERE regexp_full_match(ver_date, '[0-9]{8}') AND try_strptime(ver_date, '%Y%m%d') IS NOT NULL
), named AS (
    SELECT r.run_id, f.file_id, f.object_key,
           row_number() OVER (PARTITION BY r.run_id ORDER BY f.uploaded_at DESC, f.file_id DESC) AS rn
    FROM runs r JOIN feed_files f
      ON f.bucket = r.input_bucket AND f.object_key = 'sns_advertisement_' || r.ver_date || '.csv'
     AND f.uploaded_at <= r.requested_at
), hidden AS (
    SELECT r.run_id, f.file_id, f.object_key,
           row_number() OVER (PARTITION BY r.run_id ORDER BY f.uploaded_at DESC, f.file_id DESC) AS rn
    FROM runs r JOIN feed_files f
      ON f.bucket = r.input_bucket AND f.object_key = '_' || r.ver_date || '.csv'
     AND f.uploaded_at <= r.requested_at
)
SELECT j.run_id, coalesce(n.file_id, h.file_id) AS file_id, coalesce(n.object_key, h.object_key) AS object_key,
       CASE WHEN n.file_id IS NOT NULL THEN false WHEN h.file_id IS NOT NULL THEN true END AS hidden
FROM job_runs j
LEFT JOIN named n ON n.run_id = j.run_id AND n.rn = 1
LEFT JOIN hidden h ON h.run_id = j.run_id AND h.rn = 1
