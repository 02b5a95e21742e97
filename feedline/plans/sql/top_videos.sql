SELECT video_title, views, channel_name
FROM video_ads
ORDER BY views DESC NULLS LAST, video_title ASC NULLS LAST, channel_name ASC NULLS LAST
LIMIT 10
