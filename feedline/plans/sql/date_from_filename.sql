WITH named AS (
    SELECT file_id, uploaded_at, regexp_extract(object_key, '[^/]*$', 0) AS name
    FROM feed_files
), keyed AS (
    SELECT *, nullif(regexp_extract(name, '([0-9]{8})\.csv$', 1), '') AS date_key
    FROM named
)
SELECT file_id, name, date_key,
       CASE WHEN date_key IS NULL THEN CAST(timezone('UTC', uploaded_at) AS DATE)
            ELSE CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END AS partition_date,
       date_key IS NULL AS defaulted
FROM keyed
