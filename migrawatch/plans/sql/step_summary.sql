-- Numbered steps with status and duration labels.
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
SELECT run_id, seq, CAST(row_number() OVER (PARTITION BY run_id ORDER BY seq) AS INTEGER) AS number, name,
       CASE WHEN status = 'PASSED' THEN 'OK' ELSE status END AS label,
       CASE WHEN duration_ms IS NULL THEN NULL
            WHEN duration_ms < 1000 THEN CAST(duration_ms AS VARCHAR) || 'ms'
            WHEN duration_ms < 60000 THEN CAST(duration_ms // 1000 AS VARCHAR) || 's'
            WHEN (duration_ms // 1000) % 60 = 0 THEN CAST(duration_ms // 60000 AS VARCHAR) || 'm'
            ELSE CAST(duration_ms // 60000 AS VARCHAR) || 'm ' || CAST((duration_ms // 1000) % 60 AS VARCHAR) || 's' END AS duration_label
FROM steps
