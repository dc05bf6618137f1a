-- Forward scripts with and without rollbacks per repository; coverage rounded half to even.
WITH s AS (
    SELECT DISTINCT repo_id, path FROM repo_files
    WHERE origin = 'tree' AND starts_with(path, 'src/main/resources/SQLInput/') AND lower(path) LIKE '%.sql'
),
n AS (SELECT repo_id, path, regexp_extract(path, '^(.*/)', 1) AS dir, regexp_extract(path, '([^/]*)$', 1) AS name FROM s),
st AS (SELECT *, substr(name, 1, length(name) - 4) AS stem FROM n),
cl AS (
    SELECT *,
           CASE WHEN suffix(stem, '_RB') AND regexp_full_match(substr(stem, 1, length(stem) - 3),
                     '[NU][0-9]{4}_(TA|SP|FN|PA|IX|SE|TS|PK|FK|TY|DML|GRT|USR|TBS|INS|DEL|UPD)_[A-Za-z0-9_]+') THEN 'rollback'
                WHEN regexp_full_match(stem, '[NU][0-9]{4}_(TA|SP|FN|PA|IX|SE|TS|PK|FK|TY|DML|GRT|USR|TBS|INS|DEL|UPD)_[A-Za-z0-9_]+') THEN 'forward'
                ELSE 'bad' END AS role
    FROM st
),
b AS (SELECT *, CASE WHEN role = 'rollback' THEN substr(stem, 1, length(stem) - 3) ELSE stem END AS base FROM cl),
g AS (
    SELECT repo_id, dir, base, count(*) FILTER (WHERE role = 'forward') AS f, count(*) FILTER (WHERE role = 'rollback') AS r
    FROM b WHERE role <> 'bad' GROUP BY ALL
),
o AS (
    SELECT b.repo_id, b.role,
           CASE WHEN b.role = 'bad' THEN 'BAD_NAME'
                WHEN b.role = 'forward' AND g.r > 0 THEN 'PAIRED'
                WHEN b.role = 'rollback' AND g.f > 0 THEN 'PAIRED'
                WHEN b.role = 'forward' THEN 'MISSING_ROLLBACK' ELSE 'ORPHAN_ROLLBACK' END AS outcome
    FROM b LEFT JOIN g ON b.repo_id = g.repo_id AND b.dir = g.dir AND b.base = g.base
),
c AS (
    SELECT repo_id,
           count(*) FILTER (WHERE role = 'forward') AS forwards,
           count(*) FILTER (WHERE role = 'forward' AND outcome = 'PAIRED') AS paired,
           count(*) FILTER (WHERE outcome = 'MISSING_ROLLBACK') AS missing,
           count(*) FILTER (WHERE outcome = 'ORPHAN_ROLLBACK') AS orphans,
           count(*) FILTER (WHERE outcome = 'BAD_NAME') AS bad_names
    FROM o GROUP BY repo_id
)
SELECT repo_id, CAST(forwards AS INTEGER) AS forwards, CAST(paired AS INTEGER) AS paired,
       CAST(missing AS INTEGER) AS missing, CAST(orphans AS INTEGER) AS orphans, CAST(bad_names AS INTEGER) AS bad_names,
       CASE WHEN forwards = 0 THEN NULL
            ELSE (1000 * paired // forwards
                  + CASE WHEN 2 * (1000 * paired % forwards) > forwards
                              OR (2 * (1000 * paired % forwards) = forwards AND (1000 * paired // forwards) % 2 = 1)
                         THEN 1 ELSE 0 END) / 10.0 END AS coverage
FROM c
