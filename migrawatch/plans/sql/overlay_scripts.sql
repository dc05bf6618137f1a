-- Tree with the input directory replaced by the pending scripts.
WITH f AS (SELECT DISTINCT repo_id, origin, path, content FROM repo_files),
pend AS (SELECT * FROM f WHERE origin = 'pending' AND lower(path) LIKE '%.sql'),
has AS (SELECT DISTINCT repo_id FROM pend)
SELECT repo_id, path, 'tree' AS source, content FROM f
WHERE origin = 'tree'
  AND NOT (repo_id IN (SELECT repo_id FROM has) AND starts_with(path, 'src/main/resources/SQLInput/'))
UNION ALL
SELECT repo_id, 'src/main/resources/SQLInput/' || path, 'pending', content FROM pend
