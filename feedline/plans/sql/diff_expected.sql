WITH actual AS (
    SELECT video_title, views, channel_name, channel_subscribers, likes, video_duration_minutes,
           video_category, partition_date, count(*) AS c
    FROM video_ads
    WHERE partition_date IN (SELECT partition_date FROM expected_ads)
    GROUP BY ALL
), expected AS (
    SELECT video_title, views, channel_name, channel_subscribers, likes, video_duration_minutes,
           video_category, partition_date, count(*) AS c
    FROM expected_ads
    GROUP BY ALL
), both_sides AS (
    SELECT coalesce(a.video_title, e.video_title) AS video_title,
           coalesce(a.views, e.views) AS views,
           coalesce(a.channel_name, e.channel_name) AS channel_name,
           coalesce(a.channel_subscribers, e.channel_subscribers) AS channel_subscribers,
           coalesce(a.likes, e.likes) AS likes,
           coalesce(a.video_duration_minutes, e.video_duration_minutes) AS video_duration_minutes,
           coalesce(a.video_category, e.video_category) AS video_category,
           coalesce(a.partition_date, e.partition_date) AS partition_date,
           coalesce(a.c, 0) AS a, coalesce(e.c, 0) AS e
    FROM actual a FULL OUTER JOIN expected e
      ON a.video_title IS NOT DISTINCT FROM e.video_title
     AND a.views IS NOT DISTINCT FROM e.views
     AND a.channel_name IS NOT DISTINCT FROM e.channel_name
     AND a.channel_subscribers IS NOT DISTINCT FROM e.channel_subscribers
     AND a.likes IS NOT DISTINCT FROM e.likes
     AND a.video_duration_minutes IS NOT DISTINCT FROM e.video_duration_minutes
     AND a.video_category IS NOT DISTINCT FROM e.video_category
     AND a.partition_date IS NOT DISTINCT FROM e.partition_date
)
SELECT CASE WHEN a > e THEN 'unexpected' ELSE 'missing' END AS side,
       CAST(abs(a - e) AS BIGINT) AS n,
       video_title, views, channel_name, channel_subscribers, likes, video_duration_minutes,
       video_category, partition_date
FROM both_sides
WHERE a <> e
