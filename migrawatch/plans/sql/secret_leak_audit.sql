-- Unscrubbed occurrences of each run secret by source.
WITH s AS (
    SELECT run_id, unnest(secrets) AS secret, generate_subscripts(secrets, 1) AS ord FROM runs
),
steps AS (SELECT DISTINCT ON (run_id, seq) run_id, error, trace FROM run_steps),
logs AS (SELECT DISTINCT ON (run_id, seq) run_id, trace FROM command_logs),
texts AS (
    SELECT run_id, 'runs.repo_url' AS source, repo_url AS text FROM runs
    UNION ALL SELECT run_id, 'run_steps.error', error FROM steps
    UNION ALL SELECT run_id, 'run_steps.trace', trace FROM steps
    UNION ALL SELECT run_id, 'command_logs.trace', trace FROM logs
),
c AS (
    SELECT s.run_id, CAST(s.ord AS INTEGER) AS ord, t.source,
           coalesce((length(t.text) - length(replace(t.text, s.secret, ''))) // length(s.secret), 0) AS n
    FROM s JOIN texts t USING (run_id)
    WHERE s.secret IS NOT NULL AND s.secret <> ''
)
SELECT run_id, ord, source, CAST(sum(n) AS BIGINT) AS occurrences FROM c
GROUP BY run_id, ord, source HAVING sum(n) > 0
