-- Activity sessions of each run, split at gaps longer than fifteen minutes.
WITH d AS (SELECT DISTINCT run_id, name, done, failed, ts FROM step_events),
g AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 900000000 THEN 1 ELSE 0 END AS new_s
    FROM d WINDOW w AS (PARTITION BY run_id ORDER BY ts, name, done)
),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY run_id ORDER BY ts, name, done ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT run_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS events
FROM s GROUP BY run_id, sid
