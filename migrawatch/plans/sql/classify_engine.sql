-- Engine per repository from url and driver; the last duplicate entry wins.
WITH files AS (
    SELECT DISTINCT repo_id, content FROM repo_files
    WHERE origin = 'tree' AND path = 'src/main/resources/db/liquibase.properties' AND content IS NOT NULL
),
parts AS (SELECT repo_id, string_split(content, E'\n') AS arr FROM files),
lines AS (SELECT repo_id, unnest(arr) AS raw, generate_subscripts(arr, 1) AS line_no FROM parts),
ent AS (
    SELECT repo_id, line_no,
           regexp_replace(split_part(raw, '=', 1), '^[\s\p{Z}\x{85}\x0B]+|[\s\p{Z}\x{85}\x0B]+$', '', 'g') AS key,
           regexp_replace(substr(raw, strpos(raw, '=') + 1), '^[\s\p{Z}\x{85}\x0B]+|[\s\p{Z}\x{85}\x0B]+$', '', 'g') AS value,
           regexp_replace(raw, '^[\s\p{Z}\x{85}\x0B]+|[\s\p{Z}\x{85}\x0B]+$', '', 'g') AS t
    FROM lines
),
props AS (
    SELECT repo_id,
           lower(coalesce(arg_max(value, line_no) FILTER (WHERE key = 'url'), '')) AS url,
           lower(coalesce(arg_max(value, line_no) FILTER (WHERE key = 'driver'), '')) AS driver
    FROM ent
    WHERE t <> '' AND NOT starts_with(t, '#') AND NOT starts_with(t, '!') AND contains(t, '=')
    GROUP BY repo_id
),
kinds AS (
    SELECT r.repo_id, f.repo_id IS NOT NULL AS has_file,
           CASE WHEN contains(coalesce(p.url, ''), 'jdbc:postgresql') THEN 'postgres'
                WHEN contains(coalesce(p.url, ''), 'jdbc:oracle') THEN 'oracle'
                WHEN contains(coalesce(p.url, ''), 'jdbc:snowflake') OR contains(coalesce(p.url, ''), 'snowflakecomputing.com') THEN 'snowflake'
                ELSE 'none' END AS url_kind,
           CASE WHEN contains(coalesce(p.driver, ''), 'postgresql') THEN 'postgres'
                WHEN contains(coalesce(p.driver, ''), 'oracle') THEN 'oracle'
                WHEN contains(coalesce(p.driver, ''), 'snowflake') THEN 'snowflake'
                ELSE 'none' END AS driver_kind
    FROM (SELECT DISTINCT repo_id FROM repo_files) r
    LEFT JOIN files f USING (repo_id) LEFT JOIN props p USING (repo_id)
),
eng AS (
    SELECT repo_id, url_kind, driver_kind,
           CASE WHEN NOT has_file THEN 'NO_PROPERTIES'
                WHEN url_kind = 'oracle' AND driver_kind = 'postgres' THEN 'AMBIGUOUS'
                WHEN url_kind = 'snowflake' OR driver_kind = 'snowflake' THEN 'SNOWFLAKE'
                WHEN url_kind = 'oracle' OR driver_kind = 'oracle' THEN 'ORACLE'
                WHEN url_kind = 'postgres' OR driver_kind = 'postgres' THEN 'POSTGRES'
                ELSE 'UNRECOGNISED' END AS engine
    FROM kinds
)
SELECT repo_id, url_kind, driver_kind, engine, engine = 'POSTGRES' AS accepted FROM eng
