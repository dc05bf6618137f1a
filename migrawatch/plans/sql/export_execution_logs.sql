-- Numbered, labelled steps with scrubbed errors for every known run.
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
SELECT s.run_id, s.seq, CAST(row_number() OVER (PARTITION BY s.run_id ORDER BY s.seq) AS INTEGER) AS number, s.name,
       CASE WHEN s.status = 'PASSED' THEN 'OK' ELSE s.status END AS label,
       CASE WHEN s.duration_ms IS NULL THEN NULL
            WHEN s.duration_ms < 1000 THEN CAST(s.duration_ms AS VARCHAR) || 'ms'
            WHEN s.duration_ms < 60000 THEN CAST(s.duration_ms // 1000 AS VARCHAR) || 's'
            WHEN (s.duration_ms // 1000) % 60 = 0 THEN CAST(s.duration_ms // 60000 AS VARCHAR) || 'm'
            ELSE CAST(s.duration_ms // 60000 AS VARCHAR) || 'm ' || CAST((s.duration_ms // 1000) % 60 AS VARCHAR) || 's' END AS duration_label,
       nullif(list_reduce(coalesce(list_filter(r.secrets, lambda x: x IS NOT NULL AND x <> ''), []::VARCHAR[]),
                          lambda acc, x: replace(acc, x, '[REDACTED]'), s.error), '') AS error
FROM steps s JOIN runs r USING (run_id)
