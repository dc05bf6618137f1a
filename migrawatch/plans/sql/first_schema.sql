-- First CREATE SCHEMA per repository in directory-walk order, and its login.
WITH tree AS (
    SELECT DISTINCT repo_id, path, content FROM repo_files WHERE origin = 'tree'
),
hits AS (
    SELECT repo_id, path,
           regexp_extract(content, '(?i)CREATE\s+SCHEMA\s+(?:IF\s+NOT\s+EXISTS\s+)?"?(\w+)"?', 1) AS schema_name
    FROM tree
    WHERE lower(path) LIKE '%.sql' AND content IS NOT NULL
      AND regexp_matches(content, '(?i)CREATE\s+SCHEMA\s+(?:IF\s+NOT\s+EXISTS\s+)?"?(\w+)"?')
),
firsts AS (
    SELECT repo_id,
           arg_min(schema_name, string_split(path, '/')) AS schema_name,
           arg_min(path, string_split(path, '/')) AS path
    FROM hits GROUP BY repo_id
)
SELECT r.repo_id, f.schema_name, 'lb_' || f.schema_name AS login, f.path
FROM (SELECT DISTINCT repo_id FROM tree) r LEFT JOIN firsts f USING (repo_id)
