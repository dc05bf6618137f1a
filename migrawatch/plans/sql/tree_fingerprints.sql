-- Tree fingerprints against the previous snapshot.
WITH cur AS (
    SELECT DISTINCT repo_id, path, sha256(content) AS h FROM repo_files
    WHERE origin = 'tree' AND content IS NOT NULL
),
c AS (SELECT repo_id, sha256(string_agg(path || ':' || h, E'\n' ORDER BY path)) AS fp FROM cur GROUP BY repo_id),
prev AS (SELECT DISTINCT repo_id, path, sha256 AS h FROM file_manifest),
p AS (SELECT repo_id, sha256(string_agg(path || ':' || h, E'\n' ORDER BY path)) AS fp FROM prev GROUP BY repo_id)
SELECT coalesce(c.repo_id, p.repo_id) AS repo_id, c.fp AS fingerprint, p.fp AS previous,
       CASE WHEN p.fp IS NULL THEN 'NEW' WHEN c.fp IS NULL THEN 'REMOVED'
            WHEN c.fp <> p.fp THEN 'CHANGED' ELSE 'UNCHANGED' END AS outcome
FROM c FULL OUTER JOIN p ON c.repo_id = p.repo_id
