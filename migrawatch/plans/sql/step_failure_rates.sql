-- Executions, failures and duration range per step name.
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
)
SELECT name, CAST(count(*) AS BIGINT) AS executions,
       CAST(count(*) FILTER (WHERE status IN ('FAILED', 'ABORTED')) AS BIGINT) AS failures,
       count(*) FILTER (WHERE status IN ('FAILED', 'ABORTED')) / count(*) AS failure_rate,
       min(duration_ms) AS min_ms, max(duration_ms) AS max_ms, avg(duration_ms) AS mean_ms
FROM steps GROUP BY name
