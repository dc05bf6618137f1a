-- Final state of every run step from its start and done events.
SELECT run_id, name,
       CASE WHEN bool_or(done AND failed) THEN 'FAILED' WHEN bool_or(done) THEN 'OK' ELSE 'RUNNING' END AS state,
       min(ts) FILTER (WHERE NOT done) AS started_at,
       max(ts) FILTER (WHERE done) AS ended_at
FROM step_events GROUP BY run_id, name
