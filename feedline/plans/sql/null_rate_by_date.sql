SELECT partition_date, 'video_title' AS column_name, count(*) AS rows, count(*) FILTER (WHERE video_title IS NULL) AS nulls
FROM video_ads GROUP BY partition_date
UNION ALL
SELECT partition_date, 'views' AS column_name, count(*) AS rows, count(*) FILTER (WHERE views IS NULL) AS nulls
FROM video_ads GROUP BY partition_date
UNION ALL
SELECT partition_date, 'channel_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE channel_name IS NULL) AS nulls
FROM video_ads GROUP BY partition_date
UNION ALL
SELECT partition_date, 'channel_subscribers' AS column_name, count(*) AS rows, count(*) FILTER (WHERE channel_subscribers IS NULL) AS nulls
FROM video_ads GROUP BY partition_date
UNION ALL
SELECT partition_date, 'likes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE likes IS NULL) AS nulls
FROM video_ads GROUP BY partition_date
UNION ALL
SELECT partition_date, 'video_duration_minutes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE video_duration_minutes IS NULL) AS nulls
FROM video_ads GROUP BY partition_date
UNION ALL
SELECT partition_date, 'video_category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE video_category IS NULL) AS nulls
FROM video_ads GROUP BY partition_date
