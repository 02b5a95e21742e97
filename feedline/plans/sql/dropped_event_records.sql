WITH flat AS (
    SELECT event_id, position, r.bucket AS bucket, url_decode(replace(r.object_key, '+', ' ')) AS object_key,
           r.event_time AS event_time, r.sequencer AS sequencer
    FROM (
        SELECT event_id, unnest(records) AS r, CAST(generate_subscripts(records, 1) AS INTEGER) AS position
        FROM object_events
        WHERE event_source = 'storage'
    )
)
SELECT l.event_id, l.position, l.bucket, l.object_key, l.event_time, l.sequencer,
       EXISTS (
           SELECT 1 FROM flat f
           WHERE f.position = 1 AND f.bucket = l.bucket AND f.object_key = l.object_key
             AND f.sequencer IS NOT DISTINCT FROM l.sequencer
       ) AS covered
FROM flat l
WHERE l.position >= 2
