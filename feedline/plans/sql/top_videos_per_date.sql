SELECT partition_date, rank, video_title, views, channel_name
FROM (
    SELECT partition_date, video_title, views, channel_name,
           CAST(row_number() OVER (
               PARTITION BY partition_date
               ORDER BY views DESC NULLS LAST, video_title ASC NULLS LAST, channel_name ASC NULLS LAST
           ) AS INTEGER) AS rank
    FROM video_ads
)
WHERE rank <= 10
