WITH live AS (
  SELECT run_id, name,
         CASE WHEN bool_or(done AND failed) THEN 'FAILED' WHEN bool_or(done) THEN 'OK' ELSE 'RUNNING' END AS live
  FROM step_events GROUP BY run_id, name
), records AS (
  SELECT run_id, name, status FROM run_steps
  UNION ALL
  SELECT run_id, name,
         CASE WHEN coalesce(cancelled, false) THEN 'ABORTED'
              WHEN coalesce(exit_code, 1) <> 0 OR contains(coalesce(trace, ''), 'BUILD FAILURE') THEN 'FAILED'
              ELSE 'PASSED' END
  FROM command_logs
), recorded AS (
  SELECT run_id, name,
         CASE WHEN count(*) FILTER (WHERE status IN ('FAILED', 'ABORTED')
                                       OR name = 'cleanup' AND status IS DISTINCT FROM 'PASSED') > 0
              THEN 'FAILED' ELSE 'OK' END AS recorded
  FROM records GROUP BY run_id, name
)
SELECT run_id, name, live, recorded,
       CASE WHEN recorded IS NULL THEN 'NO_RECORD' WHEN live IS NULL THEN 'NO_EVENTS'
            WHEN live = 'RUNNING' THEN 'UNFINISHED' WHEN live = recorded THEN 'MATCH'
            ELSE 'CONTRADICTION' END AS outcome
FROM live FULL JOIN recorded USING (run_id, name)
