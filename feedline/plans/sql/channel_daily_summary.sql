SELECT partition_date, channel_name,
       count(*) AS rows,
       count(DISTINCT video_title) AS videos,
       CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS BIGINT) AS likes,
       max(channel_subscribers) AS max_subscribers
FROM video_ads
WHERE channel_name IS NOT NULL
GROUP BY partition_date, channel_name
