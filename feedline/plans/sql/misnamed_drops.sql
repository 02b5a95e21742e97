WITH named AS (
    SELECT file_id, bucket, object_key,
           regexp_extract(object_key, '[^/]*$', 0) AS name,
           regexp_full_match(object_key, 'sns_advertisement_[0-9]{8}\.csv') AS template,
           try_strptime(regexp_extract(object_key, '^sns_advertisement_([0-9]{8})\.csv$', 1), '%Y%m%d') AS day
    FROM feed_files
)
SELECT file_id, bucket, object_key,
       CASE WHEN contains(object_key, '/') THEN 'subfolder'
            WHEN starts_with(object_key, '_') OR starts_with(object_key, '.') THEN 'hidden'
            WHEN template THEN 'impossible_date'
            WHEN regexp_full_match(lower(object_key), 'sns_advertisement_[0-9]{8}\.csv') THEN 'wrong_case'
            WHEN regexp_full_match(object_key, 'sns_advertisement_[0-9]{9,}\.csv') THEN 'extra_digits'
            ELSE 'no_date' END AS reason,
       nullif(regexp_extract(name, '([0-9]{8})\.csv$', 1), '') AS date_key
FROM named
WHERE NOT (template AND day IS NOT NULL)
