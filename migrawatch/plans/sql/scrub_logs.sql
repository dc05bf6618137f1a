-- Step errors and traces with each run's secrets replaced in list order.
WITH t AS (
    SELECT * FROM (SELECT DISTINCT ON (run_id, seq) run_id, seq, name, error, trace FROM run_steps)
    UNION ALL
    SELECT run_id, seq, name, CAST(NULL AS VARCHAR), trace FROM (SELECT DISTINCT ON (run_id, seq) * FROM command_logs)
)
SELECT t.run_id, t.seq, t.name,
       list_reduce(coalesce(list_filter(r.secrets, lambda s: s IS NOT NULL AND s <> ''), []::VARCHAR[]),
                   lambda acc, s: replace(acc, s, '[REDACTED]'), t.error) AS error,
       list_reduce(coalesce(list_filter(r.secrets, lambda s: s IS NOT NULL AND s <> ''), []::VARCHAR[]),
                   lambda acc, s: replace(acc, s, '[REDACTED]'), t.trace) AS trace
FROM t LEFT JOIN runs r USING (run_id)
