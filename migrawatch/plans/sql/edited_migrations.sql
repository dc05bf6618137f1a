-- Migration scripts that changed, moved or went since the last snapshot.
WITH cur AS (
    SELECT DISTINCT repo_id, path, sha256(content) AS h FROM repo_files
    WHERE origin = 'tree' AND starts_with(path, 'src/main/resources/SQLInput/') AND lower(path) LIKE '%.sql'
),
old AS (
    SELECT DISTINCT repo_id, path, sha256 AS h FROM file_manifest
    WHERE starts_with(path, 'src/main/resources/SQLInput/') AND lower(path) LIKE '%.sql'
),
moved AS (
    SELECT repo_id, h, min(path) AS new_path FROM cur
    WHERE (repo_id, path) NOT IN (SELECT (repo_id, path) FROM file_manifest)
    GROUP BY repo_id, h
)
SELECT old.repo_id, old.path,
       CASE WHEN cur.path IS NOT NULL THEN 'EDITED' WHEN new_path IS NOT NULL THEN 'RENAMED' ELSE 'REMOVED' END AS change,
       CASE WHEN cur.path IS NULL THEN new_path END AS new_path
FROM old
LEFT JOIN cur ON cur.repo_id = old.repo_id AND cur.path = old.path
LEFT JOIN moved ON moved.repo_id = old.repo_id AND moved.h = old.h
WHERE cur.h IS DISTINCT FROM old.h
