WITH storage AS (
    SELECT event_id, received_at, records,
           row_number() OVER (PARTITION BY records ORDER BY received_at, event_id) AS rn,
           count(*) OVER (PARTITION BY records) AS deliveries,
           max(received_at) OVER (PARTITION BY records) AS last_received_at
    FROM object_events
    WHERE event_source = 'storage' AND len(records) > 0
)
SELECT event_id AS first_event_id, deliveries, received_at AS first_received_at, last_received_at
FROM storage
WHERE rn = 1 AND deliveries >= 2
