SELECT partition_date, video_category, count(*) AS record_count
FROM video_ads
GROUP BY partition_date, video_category
