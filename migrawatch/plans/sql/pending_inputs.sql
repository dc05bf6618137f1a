-- Pending SQL scripts per registered repository.
WITH p AS (
    SELECT repo_id, count(DISTINCT path) AS n FROM repo_files
    WHERE origin = 'pending' AND lower(path) LIKE '%.sql' GROUP BY repo_id
)
SELECT r.repo_id, CAST(coalesce(p.n, 0) AS BIGINT) AS pending_count, coalesce(p.n, 0) = 0 AS usage_error
FROM repos r LEFT JOIN p USING (repo_id)
