-- Numbering of forward migration scripts per directory.
WITH s AS (
    SELECT DISTINCT repo_id, path FROM repo_files
    WHERE origin = 'tree' AND starts_with(path, 'src/main/resources/SQLInput/') AND lower(path) LIKE '%.sql'
),
n AS (
    SELECT repo_id, regexp_extract(path, '^(.*/)', 1) AS directory,
           regexp_extract(path, '([^/]*)$', 1) AS name FROM s
),
st AS (SELECT *, substr(name, 1, length(name) - 4) AS stem FROM n),
fw AS (
    SELECT repo_id, directory, CAST(substr(stem, 2, 4) AS INTEGER) AS number FROM st
    WHERE regexp_full_match(stem, '[NU][0-9]{4}_(TA|SP|FN|PA|IX|SE|TS|PK|FK|TY|DML|GRT|USR|TBS|INS|DEL|UPD)_[A-Za-z0-9_]+')
      AND NOT (suffix(stem, '_RB') AND regexp_full_match(substr(stem, 1, length(stem) - 3),
               '[NU][0-9]{4}_(TA|SP|FN|PA|IX|SE|TS|PK|FK|TY|DML|GRT|USR|TBS|INS|DEL|UPD)_[A-Za-z0-9_]+'))
),
per AS (SELECT repo_id, directory, number, count(*) AS uses FROM fw GROUP BY ALL)
SELECT repo_id, directory, CAST(sum(uses) AS INTEGER) AS scripts, min(number) AS min_number, max(number) AS max_number,
       CAST(max(number) - min(number) + 1 - count(*) AS INTEGER) AS gaps,
       CAST(count(*) FILTER (WHERE uses >= 2) AS INTEGER) AS reused
FROM per GROUP BY repo_id, directory
