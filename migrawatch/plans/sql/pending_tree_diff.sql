-- Effect of the overlay per relative path of the input directory.
WITH f AS (SELECT DISTINCT repo_id, origin, path, content FROM repo_files),
pend AS (SELECT repo_id, path AS rel, content FROM f WHERE origin = 'pending' AND lower(path) LIKE '%.sql'),
tree AS (
    SELECT repo_id, substr(path, length('src/main/resources/SQLInput/') + 1) AS rel, content FROM f
    WHERE origin = 'tree' AND starts_with(path, 'src/main/resources/SQLInput/')
      AND repo_id IN (SELECT repo_id FROM pend)
)
SELECT coalesce(p.repo_id, t.repo_id) AS repo_id, coalesce(p.rel, t.rel) AS rel,
       CASE WHEN p.repo_id IS NULL THEN 'DROPPED'
            WHEN t.repo_id IS NULL THEN 'NEW'
            WHEN p.content IS NOT DISTINCT FROM t.content THEN 'SAME'
            ELSE 'MODIFIED' END AS change
FROM pend p FULL OUTER JOIN tree t ON p.repo_id = t.repo_id AND p.rel = t.rel
