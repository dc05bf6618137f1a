-- The base table after every applied change; the last change per key wins.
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
),
last AS (
    SELECT account_id, arg_max(op, seq) AS op, arg_max_null(after, seq) AS after
    FROM classified WHERE NOT conflict GROUP BY account_id
)
SELECT coalesce(a.account_id, l.account_id) AS account_id,
       CASE WHEN l.account_id IS NULL THEN a.holder_name ELSE l.after.holder_name END AS holder_name,
       CASE WHEN l.account_id IS NULL THEN a.branch_code ELSE l.after.branch_code END AS branch_code,
       CASE WHEN l.account_id IS NULL THEN a.balance_cents ELSE l.after.balance_cents END AS balance_cents,
       CASE WHEN l.account_id IS NULL THEN a.status ELSE l.after.status END AS status,
       CASE WHEN l.account_id IS NULL THEN a.opened_on ELSE l.after.opened_on END AS opened_on,
       CASE WHEN l.account_id IS NULL THEN a.updated_at ELSE l.after.updated_at END AS updated_at
FROM accounts a FULL OUTER JOIN last l ON a.account_id = l.account_id
WHERE l.account_id IS NULL OR l.op <> 'DELETE'
