WITH firsts AS (
    SELECT event_id, event_source, received_at,
           CASE WHEN event_source = 'storage' THEN records[1] END AS r
    FROM object_events
), keyed AS (
    SELECT *, nullif(regexp_extract(regexp_extract(r.object_key, '[^/]*$', 0), '([0-9]{8})\.csv$', 1), '') AS k
    FROM firsts
)
SELECT event_id, event_source, r.bucket AS bucket, r.object_key AS object_key,
       coalesce(k, strftime(timezone('UTC', received_at), '%Y%m%d')) AS ver_date,
       k IS NOT NULL AS from_name
FROM keyed
