-- Runs per UTC day by verdict, pass rate and median wall time.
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
rv AS (
    SELECT CAST(r.started_at AS DATE) AS day, v.status,
           CASE WHEN r.ended_at IS NOT NULL THEN (epoch_us(r.ended_at) - epoch_us(r.started_at)) // 1000 END AS ms
    FROM runs r JOIN verdicts v USING (run_id)
),
ranked AS (
    SELECT day, ms, row_number() OVER (PARTITION BY day ORDER BY ms) AS rk, count(*) OVER (PARTITION BY day) AS n
    FROM rv WHERE ms IS NOT NULL
),
med AS (SELECT day, CAST(ms AS BIGINT) AS median_ms FROM ranked WHERE rk = (n + 1) // 2)
SELECT day, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'PASSED') AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'USAGE_ERROR') AS BIGINT) AS usage_errors,
       CAST(count(*) FILTER (WHERE status = 'ABORTED') AS BIGINT) AS aborted,
       count(*) FILTER (WHERE status = 'PASSED') / count(*) AS pass_rate,
       any_value(m.median_ms) AS median_ms
FROM rv LEFT JOIN med m USING (day) GROUP BY day
