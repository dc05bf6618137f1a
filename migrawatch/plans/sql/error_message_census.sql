-- Normalised, scrubbed error messages with counts.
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
e AS (
    SELECT s.run_id, s.name,
           trim(regexp_replace(regexp_replace(
               list_reduce(coalesce(list_filter(r.secrets, lambda x: x IS NOT NULL AND x <> ''), []::VARCHAR[]),
                           lambda acc, x: replace(acc, x, '[REDACTED]'), s.error),
               '[0-9]+', '#', 'g'), '[\s\p{Z}\x{85}\x0B]+', ' ', 'g')) AS message
    FROM steps s LEFT JOIN runs r USING (run_id)
    WHERE s.error IS NOT NULL AND s.error <> ''
)
SELECT message, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
       array_to_string(list_sort(list_distinct(list(name))), ',') AS steps
FROM e GROUP BY message
