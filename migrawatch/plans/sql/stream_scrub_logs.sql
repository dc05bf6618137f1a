-- Every command log once, scrubbed of its run's secrets.
WITH l AS (SELECT DISTINCT ON (run_id, seq) run_id, seq, name, exit_code, trace FROM command_logs)
SELECT l.run_id, l.seq, l.name, l.exit_code,
       list_reduce(coalesce(list_filter(r.secrets, lambda s: s IS NOT NULL AND s <> ''), []::VARCHAR[]),
                   lambda acc, s: replace(acc, s, '[REDACTED]'), l.trace) AS trace
FROM l LEFT JOIN runs r USING (run_id)
