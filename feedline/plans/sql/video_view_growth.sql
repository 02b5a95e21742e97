WITH daily AS (
    SELECT video_title, channel_name, partition_date, max(views) AS views
    FROM video_ads
    WHERE video_title IS NOT NULL AND channel_name IS NOT NULL
    GROUP BY video_title, channel_name, partition_date
), steps AS (
    SELECT video_title, channel_name, partition_date, views,
           lag(partition_date) OVER w AS prev_date,
           lag(views) OVER w AS prev_views
    FROM daily
    WINDOW w AS (PARTITION BY video_title, channel_name ORDER BY partition_date)
)
SELECT video_title, channel_name, partition_date, views, prev_date, prev_views, views - prev_views AS delta
FROM steps
WHERE prev_date IS NOT NULL
