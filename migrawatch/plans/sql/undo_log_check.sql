-- Every supplied undo entry against the true inverse of its change.
WITH log AS (SELECT DISTINCT ON (seq) * FROM account_changes),
marked AS (
    SELECT l.*, a.account_id IS NOT NULL AS in_base,
           {'holder_name': a.holder_name, 'branch_code': a.branch_code, 'balance_cents': a.balance_cents,
            'status': a.status, 'opened_on': a.opened_on, 'updated_at': a.updated_at} AS base_image,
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
imaged AS (
    SELECT *,
           last_value(CASE WHEN NOT conflict AND op <> 'DELETE' THEN {'img': after} END IGNORE NULLS)
               OVER (PARTITION BY account_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM classified
),
befored AS (
    SELECT *, CASE WHEN NOT conflict AND op IN ('UPDATE', 'DELETE')
                   THEN CASE WHEN prev IS NOT NULL THEN prev.img ELSE base_image END END AS before
    FROM imaged
)
SELECT seq, account_id, op,
       CASE WHEN conflict THEN 'NOT_APPLIED'
            WHEN undo_op IS NULL THEN 'MISSING'
            WHEN undo_op <> CASE op WHEN 'INSERT' THEN 'DELETE' WHEN 'UPDATE' THEN 'UPDATE' ELSE 'INSERT' END THEN 'WRONG_OP'
            WHEN op = 'INSERT' AND undo_after IS NOT NULL THEN 'WRONG_IMAGE'
            WHEN op <> 'INSERT' AND NOT (
                undo_after.holder_name IS NOT DISTINCT FROM before.holder_name
                AND undo_after.branch_code IS NOT DISTINCT FROM before.branch_code
                AND undo_after.balance_cents IS NOT DISTINCT FROM before.balance_cents
                AND undo_after.status IS NOT DISTINCT FROM before.status
                AND undo_after.opened_on IS NOT DISTINCT FROM before.opened_on
                AND undo_after.updated_at IS NOT DISTINCT FROM before.updated_at) THEN 'WRONG_IMAGE'
            ELSE 'OK' END AS outcome
FROM befored
