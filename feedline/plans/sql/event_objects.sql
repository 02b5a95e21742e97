SELECT event_id, position, r.event_time AS event_time, r.bucket AS bucket, r.object_key AS raw_key,
       url_decode(replace(r.object_key, '+', ' ')) AS object_key, r.object_size AS object_size,
       r.sequencer AS sequencer
FROM (
    SELECT event_id, unnest(records) AS r, CAST(generate_subscripts(records, 1) AS INTEGER) AS position
    FROM object_events
    WHERE event_source = 'storage'
)
