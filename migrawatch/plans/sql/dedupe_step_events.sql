-- Every step event once.
SELECT DISTINCT run_id, name, done, failed, ts FROM step_events
