WITH stored AS (
    SELECT video_category AS variant, count(*) AS rows
    FROM video_ads
    WHERE video_category IS NOT NULL
    GROUP BY video_category
), keyed AS (
    SELECT lower(regexp_replace(variant, '^\s+|\s+$', '', 'g')) AS category_key, variant, rows
    FROM stored
)
SELECT category_key, variant, rows
FROM keyed
WHERE category_key IN (SELECT category_key FROM keyed GROUP BY category_key HAVING count(*) >= 2)
