WITH all_rows AS (
    SELECT partition_date, count(*) AS rows FROM video_ads GROUP BY partition_date
), distinct_rows AS (
    SELECT partition_date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM video_ads)
    GROUP BY partition_date
)
SELECT a.partition_date, a.rows, d.distinct_rows, a.rows - d.distinct_rows AS repeated
FROM all_rows a JOIN distinct_rows d USING (partition_date)
