-- Steps whose end, or the latest event while they run, lies more than a minute after their start.
WITH steps AS (
    SELECT run_id, name, min(ts) FILTER (WHERE NOT done) AS started_at, max(ts) FILTER (WHERE done) AS ended_at,
           bool_or(failed) FILTER (WHERE done) AS failed
    FROM step_events GROUP BY run_id, name
)
SELECT run_id, name, started_at, started_at + INTERVAL 1 MINUTE AS alert_at, ended_at, failed
FROM steps
WHERE coalesce(ended_at, (SELECT max(ts) FROM step_events)) > started_at + INTERVAL 1 MINUTE
