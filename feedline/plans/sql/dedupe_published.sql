SELECT DISTINCT * FROM video_ads
