-- Scrubbed step texts in which a secret of the run is still visible.
WITH t AS (
    SELECT * FROM (SELECT DISTINCT ON (run_id, seq) run_id, seq, error, trace FROM run_steps)
    UNION ALL
    SELECT run_id, seq, CAST(NULL AS VARCHAR), trace FROM (SELECT DISTINCT ON (run_id, seq) * FROM command_logs)
),
s AS (
    SELECT t.run_id, t.seq, r.secrets,
           list_reduce(coalesce(list_filter(r.secrets, lambda x: x IS NOT NULL AND x <> ''), []::VARCHAR[]),
                       lambda acc, x: replace(acc, x, '[REDACTED]'), t.error) AS error,
           list_reduce(coalesce(list_filter(r.secrets, lambda x: x IS NOT NULL AND x <> ''), []::VARCHAR[]),
                       lambda acc, x: replace(acc, x, '[REDACTED]'), t.trace) AS trace
    FROM t JOIN runs r USING (run_id)
),
texts AS (
    SELECT run_id, seq, 'error' AS "column", error AS text, secrets FROM s
    UNION ALL SELECT run_id, seq, 'trace', trace, secrets FROM s
),
x AS (SELECT run_id, seq, "column", text, unnest(secrets) AS secret FROM texts)
SELECT run_id, seq, "column",
       CAST(sum(coalesce((length(text) - length(replace(text, secret, ''))) // length(secret), 0)) AS BIGINT) AS residue
FROM x WHERE secret IS NOT NULL AND secret <> ''
GROUP BY run_id, seq, "column"
HAVING sum(coalesce((length(text) - length(replace(text, secret, ''))) // length(secret), 0)) > 0
