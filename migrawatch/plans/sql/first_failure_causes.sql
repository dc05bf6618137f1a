-- Steps at which runs fail first, with their share of failing runs.
WITH steps AS (
    SELECT * FROM (SELECT DISTINCT ON (run_id, seq) run_id, seq, name, status, duration_ms, error, trace FROM run_steps)
    UNION ALL
    SELECT run_id, seq, name,
           CASE WHEN coalesce(cancelled, false) THEN 'ABORTED' WHEN coalesce(exit_code, 1) <> 0 THEN 'FAILED'
                WHEN contains(trace, 'BUILD FAILURE') THEN 'FAILED' ELSE 'PASSED' END,
           duration_ms,
           CASE WHEN coalesce(cancelled, false) THEN 'context cancelled'
                WHEN coalesce(exit_code, 1) <> 0 THEN 'maven container exited with code ' || CAST(coalesce(exit_code, 1) AS VARCHAR)
                WHEN contains(trace, 'BUILD FAILURE') THEN 'BUILD FAILURE detected in Maven output' END,
           trace
    FROM (SELECT DISTINCT ON (run_id, seq) * FROM command_logs)
),
verdicts AS (
    SELECT r.run_id, r.repo_id, r.keep_workspace, f.failed_step, f.cleanup_failed,
           CASE WHEN f.failed_step = 'input-check' THEN 'USAGE_ERROR' WHEN f.failed_step IS NOT NULL THEN 'FAILED'
                WHEN r.ended_at IS NULL THEN 'ABORTED' ELSE 'PASSED' END AS status
    FROM runs r LEFT JOIN (
        SELECT run_id,
               arg_min(name, seq) FILTER (WHERE status IN ('FAILED', 'ABORTED') AND name <> 'cleanup') AS failed_step,
               bool_or(status = 'FAILED') FILTER (WHERE name = 'cleanup') AS cleanup_failed
        FROM steps GROUP BY run_id
    ) f USING (run_id)
)
SELECT failed_step, CAST(count(*) AS BIGINT) AS runs,
       count(*) / (SELECT count(*) FROM verdicts WHERE failed_step IS NOT NULL) AS share,
       CAST(count(DISTINCT repo_id) AS BIGINT) AS repos
FROM verdicts WHERE failed_step IS NOT NULL GROUP BY failed_step
