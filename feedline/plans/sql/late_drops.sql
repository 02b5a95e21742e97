WITH dated AS (
    SELECT file_id, bucket, object_key, uploaded_at,
           CAST(try_strptime(regexp_extract(object_key, '^sns_advertisement_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE)
               AS partition_date
    FROM feed_files
    WHERE regexp_full_match(object_key, 'sns_advertisement_[0-9]{8}\.csv')
), timed AS (
    SELECT *, epoch_us(uploaded_at)
              - ((partition_date - DATE '1970-01-01' + 1) * 86400 + 6 * 3600) * CAST(1000000 AS BIGINT) AS late_us
    FROM dated
    WHERE partition_date IS NOT NULL
)
SELECT file_id, bucket, object_key, partition_date, uploaded_at, late_us / 3600000000.0 AS hours_late
FROM timed
WHERE late_us > 0
