-- Changes that cannot apply, evaluated in seq order.
WITH log AS (SELECT DISTINCT ON (seq) * FROM account_changes),
marked AS (
    SELECT l.*, a.account_id IS NOT NULL AS in_base,
           last_value(CASE WHEN l.op = 'INSERT' THEN 1 WHEN l.op = 'DELETE' THEN 0 END IGNORE NULLS)
               OVER (PARTITION BY l.account_id ORDER BY l.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_id
    FROM log l LEFT JOIN accounts a ON a.account_id = l.account_id
),
classified AS (
    SELECT *, CASE WHEN last_id IS NULL THEN in_base ELSE last_id = 1 END AS exists_before,
           CASE WHEN op = 'INSERT' THEN (CASE WHEN last_id IS NULL THEN in_base ELSE last_id = 1 END)
                WHEN op IN ('UPDATE', 'DELETE') THEN NOT (CASE WHEN last_id IS NULL THEN in_base ELSE last_id = 1 END)
                ELSE true END AS conflict
    FROM marked
)
SELECT seq, account_id, op, tag, CASE WHEN op = 'INSERT' THEN 'KEY_EXISTS' ELSE 'KEY_MISSING' END AS reason
FROM classified WHERE conflict
