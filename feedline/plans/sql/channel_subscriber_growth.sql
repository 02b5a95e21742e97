WITH counted AS (
    SELECT channel_name, partition_date, channel_subscribers
    FROM video_ads
    WHERE channel_name IS NOT NULL AND channel_subscribers IS NOT NULL
), bounds AS (
    SELECT channel_name, min(partition_date) AS first_date, max(partition_date) AS last_date
    FROM counted
    GROUP BY channel_name
), first_value AS (
    SELECT c.channel_name, max(c.channel_subscribers) AS v
    FROM counted c JOIN bounds b ON c.channel_name = b.channel_name AND c.partition_date = b.first_date
    GROUP BY c.channel_name
), last_value AS (
    SELECT c.channel_name, max(c.channel_subscribers) AS v
    FROM counted c JOIN bounds b ON c.channel_name = b.channel_name AND c.partition_date = b.last_date
    GROUP BY c.channel_name
)
SELECT b.channel_name, b.first_date, b.last_date,
       f.v AS first_subscribers, l.v AS last_subscribers, l.v - f.v AS growth
FROM bounds b
JOIN first_value f ON f.channel_name = b.channel_name
JOIN last_value l ON l.channel_name = b.channel_name
