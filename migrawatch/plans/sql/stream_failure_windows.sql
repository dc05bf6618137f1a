-- Done events, failures and failing runs per step name per ten-minute window.
WITH d AS (SELECT DISTINCT run_id, name, done, failed, ts FROM step_events WHERE done),
w AS (
    SELECT to_timestamp((epoch_us(ts) // 600000000) * 600) AS window_start, name, run_id,
           count(*) AS done_n, count(*) FILTER (WHERE failed) AS failures
    FROM d GROUP BY ALL
)
SELECT window_start, name, CAST(sum(done_n) AS BIGINT) AS done, CAST(sum(failures) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE failures > 0) AS BIGINT) AS runs_failed
FROM w GROUP BY window_start, name
