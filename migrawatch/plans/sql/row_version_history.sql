-- One row per applied change with its version, next applied seq and balances around it.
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
),
applied AS (SELECT * FROM befored WHERE NOT conflict)
SELECT account_id, seq,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY seq) AS INTEGER) AS version,
       op,
       lead(seq) OVER (PARTITION BY account_id ORDER BY seq) AS next_seq,
       CAST(before.balance_cents AS BIGINT) AS balance_before,
       CAST(CASE WHEN op <> 'DELETE' THEN after.balance_cents END AS BIGINT) AS balance_after
FROM applied
