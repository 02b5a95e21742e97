WITH groups AS (
    SELECT content, min(file_id) AS group_id, count(*) AS members,
           count(DISTINCT bucket || chr(0) || object_key) AS paths
    FROM feed_files
    WHERE content <> ''
    GROUP BY content
)
SELECT g.group_id, f.file_id, f.bucket, f.object_key, g.members
FROM feed_files f JOIN groups g ON f.content = g.content
WHERE g.paths >= 2
