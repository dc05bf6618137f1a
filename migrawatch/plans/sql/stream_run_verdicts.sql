-- Each run's verdict from its step events.
WITH f AS (
    SELECT run_id,
           arg_min(name, (ts, name)) FILTER (WHERE done AND failed AND name <> 'cleanup') AS failed_step,
           bool_or(done AND name = 'cleanup') AS cleanup_done,
           max(ts) AS last_ts
    FROM step_events GROUP BY run_id
)
SELECT run_id,
       CASE WHEN failed_step = 'input-check' THEN 'USAGE_ERROR' WHEN failed_step IS NOT NULL THEN 'FAILED'
            WHEN cleanup_done THEN 'PASSED' ELSE 'RUNNING' END AS status,
       failed_step, last_ts
FROM f
