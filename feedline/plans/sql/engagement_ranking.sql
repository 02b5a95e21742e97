WITH latest AS (
    SELECT video_title, channel_name, partition_date, views, likes,
           row_number() OVER (
               PARTITION BY video_title, channel_name
               ORDER BY partition_date DESC, views DESC NULLS LAST, likes DESC NULLS LAST
           ) AS rn
    FROM video_ads
    WHERE video_title IS NOT NULL AND channel_name IS NOT NULL
), kept AS (
    SELECT video_title, channel_name, partition_date, views, likes,
           CAST(likes AS DOUBLE) / CAST(views AS DOUBLE) AS like_rate
    FROM latest
    WHERE rn = 1 AND views >= 1000 AND likes IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY like_rate DESC, video_title, channel_name) AS INTEGER) AS rank,
       video_title, channel_name, partition_date, views, likes, like_rate
FROM kept
ORDER BY like_rate DESC, video_title, channel_name
LIMIT 20
