SELECT partition_date,
       lower(regexp_replace(video_category, '^\s+|\s+$', '', 'g')) AS category,
       count(*) AS rows,
       CAST(sum(views) AS BIGINT) AS views,
       avg(CASE WHEN isfinite(video_duration_minutes) THEN video_duration_minutes END) AS avg_duration
FROM video_ads
WHERE video_category IS NOT NULL
GROUP BY 1, 2
