WITH timed AS (
    SELECT received_at, (epoch_us(received_at) - epoch_us(records[1].event_time)) / 1e6 AS delay
    FROM object_events
    WHERE event_source = 'storage' AND len(records) > 0
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date,
       count(*) AS deliveries, max(delay) AS max_delay_s, count(*) FILTER (WHERE delay > 3600) AS late
FROM timed
GROUP BY 1
