-- Steps with a start, no done event, started more than 30 minutes before the latest event.
WITH p AS (
    SELECT run_id, name, bool_or(done) AS any_done, min(ts) FILTER (WHERE NOT done) AS started_at
    FROM step_events GROUP BY run_id, name
)
SELECT run_id, name, started_at FROM p
WHERE NOT any_done AND started_at IS NOT NULL
  AND started_at < (SELECT max(ts) FROM step_events) - INTERVAL 30 MINUTE
