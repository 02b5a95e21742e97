SELECT video_title, channel_name, partition_date AS last_date, views, likes, channel_subscribers, video_category
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY video_title, channel_name
        ORDER BY partition_date DESC, views DESC NULLS LAST, likes DESC NULLS LAST,
                 channel_subscribers DESC NULLS LAST, video_category ASC NULLS LAST
    ) AS rn
    FROM video_ads
    WHERE video_title IS NOT NULL AND channel_name IS NOT NULL
)
WHERE rn = 1
