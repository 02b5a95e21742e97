SELECT partition_date, count(*) AS record_count
FROM video_ads
GROUP BY partition_date
ORDER BY partition_date DESC
