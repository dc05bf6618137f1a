-- Cleaned URLs and branches, SSH flag, token need and redacted display URL.
WITH c AS (
    SELECT repo_id,
           nullif(regexp_replace(regexp_replace(repo_url, '\x1b\[[0-9;]*[A-Za-z]|\x1bO[A-Za-z]|\x1b[^\[\x1b]', '', 'g'),
                                 '^[\p{Z}\x{85}\x00-\x1f\x7f]+|[\p{Z}\x{85}\x00-\x1f\x7f]+$', '', 'g'), '') AS u1,
           nullif(regexp_replace(regexp_replace(detected_url, '\x1b\[[0-9;]*[A-Za-z]|\x1bO[A-Za-z]|\x1b[^\[\x1b]', '', 'g'),
                                 '^[\p{Z}\x{85}\x00-\x1f\x7f]+|[\p{Z}\x{85}\x00-\x1f\x7f]+$', '', 'g'), '') AS u2,
           nullif(regexp_replace(regexp_replace(base_branch, '\x1b\[[0-9;]*[A-Za-z]|\x1bO[A-Za-z]|\x1b[^\[\x1b]', '', 'g'),
                                 '^[\p{Z}\x{85}\x00-\x1f\x7f]+|[\p{Z}\x{85}\x00-\x1f\x7f]+$', '', 'g'), '') AS bb,
           nullif(regexp_replace(regexp_replace(upstream, '\x1b\[[0-9;]*[A-Za-z]|\x1bO[A-Za-z]|\x1b[^\[\x1b]', '', 'g'),
                                 '^[\p{Z}\x{85}\x00-\x1f\x7f]+|[\p{Z}\x{85}\x00-\x1f\x7f]+$', '', 'g'), '') AS up
    FROM repos
),
u AS (
    SELECT repo_id, coalesce(u1, u2) AS url,
           coalesce(bb, nullif(CASE WHEN contains(up, '/') THEN substr(up, strpos(up, '/') + 1) ELSE up END, '')) AS base_branch
    FROM c
),
s AS (
    SELECT *, coalesce(starts_with(url, 'ssh://')
                       OR (NOT contains(url, '://') AND NOT starts_with(url, '/') AND NOT starts_with(url, '.')
                           AND strpos(url, '@') > 0 AND strpos(url, ':') > strpos(url, '@')), false) AS is_ssh
    FROM u
)
SELECT repo_id, url, base_branch, is_ssh, url IS NOT NULL AND NOT is_ssh AS needs_token,
       CASE WHEN strpos(url, '://') > 0 AND strpos(substr(url, strpos(url, '://') + 3), '@') > 0
            THEN substr(url, 1, strpos(url, '://') + 2) || '<redacted>@'
                 || substr(substr(url, strpos(url, '://') + 3), strpos(substr(url, strpos(url, '://') + 3), '@') + 1)
            ELSE url END AS display_url
FROM s
