WITH seen AS (
    SELECT DISTINCT video_title, channel_name, partition_date
    FROM video_ads
    WHERE video_title IS NOT NULL AND channel_name IS NOT NULL
), firsts AS (
    SELECT video_title, channel_name, min(partition_date) AS first_date
    FROM seen
    GROUP BY video_title, channel_name
), dates AS (
    SELECT DISTINCT partition_date FROM video_ads
)
SELECT d.partition_date,
       (SELECT count(*) FROM firsts f WHERE f.first_date = d.partition_date) AS new_videos,
       (SELECT count(*) FROM seen s WHERE s.partition_date = d.partition_date) AS active_videos
FROM dates d
