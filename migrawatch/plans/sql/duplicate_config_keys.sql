-- Properties keys defined more than once.
WITH files AS (
    SELECT DISTINCT repo_id, content FROM repo_files
    WHERE origin = 'tree' AND path = 'src/main/resources/db/liquibase.properties' AND content IS NOT NULL
),
parts AS (SELECT repo_id, string_split(content, E'\n') AS arr FROM files),
lines AS (SELECT repo_id, unnest(arr) AS raw, generate_subscripts(arr, 1) AS line_no, len(arr) AS n FROM parts),
kept AS (
    SELECT *, regexp_replace(raw, '^[\s\p{Z}\x{85}\x0B]+|[\s\p{Z}\x{85}\x0B]+$', '', 'g') AS t
    FROM lines WHERE NOT (line_no = n AND raw = '')
),
entries AS (
    SELECT repo_id, CAST(line_no AS INTEGER) AS line_no,
           regexp_replace(split_part(raw, '=', 1), '^[\s\p{Z}\x{85}\x0B]+|[\s\p{Z}\x{85}\x0B]+$', '', 'g') AS key,
           regexp_replace(substr(raw, strpos(raw, '=') + 1), '^[\s\p{Z}\x{85}\x0B]+|[\s\p{Z}\x{85}\x0B]+$', '', 'g') AS value
    FROM kept
    WHERE t <> '' AND NOT starts_with(t, '#') AND NOT starts_with(t, '!') AND contains(t, '=')
)
SELECT repo_id, key, CAST(count(*) AS INTEGER) AS entries, min(line_no) AS first_line, max(line_no) AS last_line,
       arg_min(value, line_no) <> arg_max(value, line_no) AS values_differ
FROM entries GROUP BY repo_id, key HAVING count(*) >= 2
