-- Tree SQL files with their directory-walk rank and line count.
WITH files AS (
    SELECT DISTINCT repo_id, path, content FROM repo_files
    WHERE origin = 'tree' AND lower(path) LIKE '%.sql'
)
SELECT repo_id, path,
       CAST(row_number() OVER (PARTITION BY repo_id ORDER BY string_split(path, '/')) AS INTEGER) AS walk_rank,
       CAST(CASE WHEN content IS NULL THEN NULL
                 WHEN length(content) = 0 THEN 0
                 ELSE length(content) - length(replace(content, E'\n', ''))
                      + CASE WHEN suffix(content, E'\n') THEN 0 ELSE 1 END END AS INTEGER) AS n_lines,
       content
FROM files
