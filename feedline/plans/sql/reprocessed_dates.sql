WITH runs AS (
    SELECT DISTINCT partition_date, processed_at, try_cast(processed_at AS TIMESTAMP) AS run_time
    FROM video_ads
), latest AS (
    SELECT partition_date, count(*) AS runs,
           arg_max(processed_at, struct_pack(t := run_time, p := processed_at)) AS processed_at,
           max(run_time) AS run_time
    FROM runs
    GROUP BY partition_date
)
SELECT partition_date, processed_at, runs,
       (epoch_us(run_time) - epoch_us(CAST(partition_date AS TIMESTAMP))) / 3600000000.0 AS lag_hours
FROM latest
WHERE (epoch_us(run_time) - epoch_us(CAST(partition_date AS TIMESTAMP))) / 3600000000.0 > 48
