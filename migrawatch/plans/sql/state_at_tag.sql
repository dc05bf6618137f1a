-- Size, active rows and balance total of the table at every release tag.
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
tags AS (SELECT tag, max(seq) AS tag_seq FROM log WHERE tag IS NOT NULL GROUP BY tag),
last AS (
    SELECT t.tag, c.account_id, arg_max(c.op, c.seq) AS op, arg_max_null(c.after, c.seq) AS after
    FROM tags t JOIN classified c ON c.seq <= t.tag_seq AND NOT c.conflict
    GROUP BY t.tag, c.account_id
),
state AS (
    SELECT t.tag, a.account_id, a.status, a.balance_cents FROM tags t CROSS JOIN accounts a
    WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.tag = t.tag AND l.account_id = a.account_id)
    UNION ALL
    SELECT tag, account_id, after.status, after.balance_cents FROM last WHERE op <> 'DELETE'
)
SELECT t.tag, t.tag_seq, CAST(count(s.account_id) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE s.status = 'ACTIVE') AS BIGINT) AS active,
       CAST(coalesce(sum(s.balance_cents), 0) AS BIGINT) AS balance_cents
FROM tags t LEFT JOIN state s USING (tag) GROUP BY t.tag, t.tag_seq
