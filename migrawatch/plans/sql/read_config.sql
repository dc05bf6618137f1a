-- Properties files as ordered line rows; entries split at the first '='.
WITH files AS (
    SELECT DISTINCT repo_id, content FROM repo_files
    WHERE origin = 'tree' AND path = 'src/main/resources/db/liquibase.properties' AND content IS NOT NULL
),
parts AS (SELECT repo_id, string_split(content, E'\n') AS arr FROM files),
lines AS (
    SELECT repo_id, unnest(arr) AS raw, generate_subscripts(arr, 1) AS line_no, len(arr) AS n FROM parts
),
kept AS (
    SELECT *, regexp_replace(raw, '^[\s\p{Z}\x{85}\x0B]+|[\s\p{Z}\x{85}\x0B]+$', '', 'g') AS t
    FROM lines WHERE NOT (line_no = n AND raw = '')
)
SELECT repo_id, CAST(line_no AS INTEGER) AS line_no, raw,
       CASE WHEN t <> '' AND NOT starts_with(t, '#') AND NOT starts_with(t, '!') AND contains(t, '=')
            THEN regexp_replace(split_part(raw, '=', 1), '^[\s\p{Z}\x{85}\x0B]+|[\s\p{Z}\x{85}\x0B]+$', '', 'g') END AS key,
       CASE WHEN t <> '' AND NOT starts_with(t, '#') AND NOT starts_with(t, '!') AND contains(t, '=')
            THEN regexp_replace(substr(raw, strpos(raw, '=') + 1), '^[\s\p{Z}\x{85}\x0B]+|[\s\p{Z}\x{85}\x0B]+$', '', 'g') END AS value
FROM kept
