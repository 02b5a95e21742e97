WITH videos AS (
    SELECT video_title, channel_name, max(views) AS reach
    FROM video_ads
    WHERE video_title IS NOT NULL AND channel_name IS NOT NULL
    GROUP BY video_title, channel_name
    HAVING max(views) IS NOT NULL
), channels AS (
    SELECT channel_name, CAST(sum(reach) AS BIGINT) AS total_views, count(*) AS videos
    FROM videos
    GROUP BY channel_name
)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, channel_name) AS INTEGER) AS rank,
       channel_name, total_views, videos
FROM channels
ORDER BY total_views DESC, channel_name
LIMIT 10
