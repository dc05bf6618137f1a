-- Flat run report fields with redacted, scrubbed URL.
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
),
cnt AS (SELECT run_id, count(*) AS n FROM steps GROUP BY run_id)
SELECT r.run_id, v.status, strftime(r.started_at, '%Y-%m-%dT%H:%M:%SZ') AS timestamp,
       list_reduce(coalesce(list_filter(r.secrets, lambda s: s IS NOT NULL AND s <> ''), []::VARCHAR[]),
                   lambda acc, s: replace(acc, s, '[REDACTED]'),
                   CASE WHEN strpos(r.repo_url, '://') > 0 AND strpos(substr(r.repo_url, strpos(r.repo_url, '://') + 3), '@') > 0
                        THEN substr(r.repo_url, 1, strpos(r.repo_url, '://') + 2) || '<redacted>@'
                             || substr(substr(r.repo_url, strpos(r.repo_url, '://') + 3),
                                       strpos(substr(r.repo_url, strpos(r.repo_url, '://') + 3), '@') + 1)
                        ELSE r.repo_url END) AS repo_url,
       r.base_branch, CAST(coalesce(c.n, 0) AS INTEGER) AS step_count,
       CASE WHEN r.ended_at IS NOT NULL THEN (epoch_us(r.ended_at) - epoch_us(r.started_at)) // 1000 END AS total_duration_ms
FROM runs r LEFT JOIN verdicts v USING (run_id) LEFT JOIN cnt c USING (run_id)
