-- SQL scripts with byte-identical content.
WITH s AS (
    SELECT DISTINCT repo_id, path, content FROM repo_files
    WHERE origin = 'tree' AND lower(path) LIKE '%.sql' AND content IS NOT NULL
)
SELECT sha256(content) AS sha256, CAST(count(*) AS BIGINT) AS files, CAST(count(DISTINCT repo_id) AS BIGINT) AS repos,
       CAST(max(strlen(content)) AS BIGINT) AS n_bytes
FROM s GROUP BY content HAVING count(*) >= 2
