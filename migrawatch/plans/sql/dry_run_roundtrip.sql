-- Apply everything, roll back to the first tag, and compare with the state at that tag.
WITH log AS (SELECT DISTINCT ON (seq) * FROM account_changes),
marked AS (
    SELECT l.*, a.account_id IS NOT NULL AS in_base,
           last_value(CASE WHEN l.op = 'INSERT' THEN 1 WHEN l.op = 'DELETE' THEN 0 END IGNORE NULLS)
               OVER (PARTITION BY l.account_id ORDER BY l.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_id
    FROM log l LEFT JOIN accounts a ON a.account_id = l.account_id
),
classified AS (
    SELECT *,
           CASE WHEN op = 'INSERT' THEN (CASE WHEN last_id IS NULL THEN in_base ELSE last_id = 1 END)
                WHEN op IN ('UPDATE', 'DELETE') THEN NOT (CASE WHEN last_id IS NULL THEN in_base ELSE last_id = 1 END)
                ELSE true END AS conflict
    FROM marked
),
target AS (SELECT arg_min(tag, seq) AS tag FROM log WHERE tag IS NOT NULL),
t AS (SELECT max(seq) AS t FROM log WHERE tag = (SELECT tag FROM target)),
last AS (
    SELECT account_id, arg_max(op, seq) AS op, arg_max_null(after, seq) AS after
    FROM classified WHERE NOT conflict GROUP BY account_id
),
applied AS (
    SELECT coalesce(a.account_id, l.account_id) AS account_id,
           CASE WHEN l.account_id IS NULL THEN {'holder_name': a.holder_name, 'branch_code': a.branch_code,
                'balance_cents': a.balance_cents, 'status': a.status, 'opened_on': a.opened_on,
                'updated_at': a.updated_at} ELSE l.after END AS img
    FROM accounts a FULL OUTER JOIN last l ON a.account_id = l.account_id
    WHERE l.account_id IS NULL OR l.op <> 'DELETE'
),
undo AS (
    SELECT account_id, arg_min(undo_op, seq) AS uop, arg_min_null(undo_after, seq) AS uimg
    FROM classified WHERE NOT conflict AND seq > (SELECT t FROM t) AND undo_op IS NOT NULL GROUP BY account_id
),
rolled AS (
    SELECT coalesce(p.account_id, u.account_id) AS account_id, CASE WHEN u.account_id IS NULL THEN p.img ELSE u.uimg END AS img
    FROM applied p FULL OUTER JOIN undo u ON p.account_id = u.account_id
    WHERE (u.account_id IS NULL AND p.account_id IS NOT NULL) OR u.uop <> 'DELETE'
),
last_t AS (
    SELECT account_id, arg_max(op, seq) AS op, arg_max_null(after, seq) AS after
    FROM classified WHERE NOT conflict AND seq <= (SELECT t FROM t) GROUP BY account_id
),
expected AS (
    SELECT coalesce(a.account_id, l.account_id) AS account_id,
           CASE WHEN l.account_id IS NULL THEN {'holder_name': a.holder_name, 'branch_code': a.branch_code,
                'balance_cents': a.balance_cents, 'status': a.status, 'opened_on': a.opened_on,
                'updated_at': a.updated_at} ELSE l.after END AS img
    FROM accounts a FULL OUTER JOIN last_t l ON a.account_id = l.account_id
    WHERE l.account_id IS NULL OR l.op <> 'DELETE'
),
flat AS (
    SELECT 1 AS w, account_id, img.holder_name AS holder_name, img.branch_code AS branch_code,
           img.balance_cents AS balance_cents, img.status AS status, img.opened_on AS opened_on, img.updated_at AS updated_at
    FROM expected
    UNION ALL
    SELECT -1, account_id, img.holder_name, img.branch_code, img.balance_cents, img.status, img.opened_on, img.updated_at
    FROM rolled
),
d AS (
    SELECT account_id, holder_name, branch_code, balance_cents, status, opened_on, updated_at, sum(w) AS dn
    FROM flat GROUP BY ALL HAVING sum(w) <> 0
)
SELECT CAST(count(*) FILTER (WHERE NOT conflict) AS BIGINT) AS applied,
       CAST(count(*) FILTER (WHERE conflict) AS BIGINT) AS conflicts,
       (SELECT tag FROM target) AS target_tag,
       CAST(count(*) FILTER (WHERE seq > (SELECT t FROM t) AND undo_op IS NULL) AS BIGINT) AS undo_missing,
       CAST((SELECT coalesce(sum(dn), 0) FROM d WHERE dn > 0) AS BIGINT) AS missing,
       CAST((SELECT coalesce(sum(-dn), 0) FROM d WHERE dn < 0) AS BIGINT) AS unexpected,
       CASE WHEN count(*) FILTER (WHERE conflict) = 0
                 AND count(*) FILTER (WHERE seq > (SELECT t FROM t) AND undo_op IS NULL) = 0
                 AND (SELECT count(*) FROM d) = 0 THEN 'PASSED' ELSE 'FAILED' END AS status
FROM classified
