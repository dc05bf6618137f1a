-- One row per file with its role in the layout, size and digest.
WITH f AS (SELECT DISTINCT repo_id, origin, path, content FROM repo_files)
SELECT repo_id, origin, path,
       CASE WHEN origin = 'tree' THEN
            CASE WHEN path = 'src/main/resources/db/liquibase.properties' THEN 'properties'
                 WHEN lower(path) LIKE '%.xml' AND starts_with(path, 'src/main/resources/db/schema/master-changelog/')
                      AND NOT contains(substr(path, length('src/main/resources/db/schema/master-changelog/') + 1), '/') THEN 'master'
                 WHEN lower(path) LIKE '%.xml' AND starts_with(path, 'src/main/resources/db/schema/') THEN 'changelog'
                 WHEN path = 'src/main/resources/Validator/RulesContracts/validation-rules.yaml' THEN 'ruleset'
                 WHEN path = 'pom.xml' THEN 'build'
                 WHEN lower(path) LIKE '%.sql' AND starts_with(path, 'src/main/resources/SQLInput/') THEN 'input_sql'
                 WHEN lower(path) LIKE '%.sql' THEN 'other_sql'
                 ELSE 'other' END
            WHEN origin = 'pending' THEN CASE WHEN lower(path) LIKE '%.sql' THEN 'pending_sql' ELSE 'other' END
            ELSE 'other' END AS kind,
       CAST(strlen(content) AS BIGINT) AS n_bytes,
       sha256(content) AS sha256
FROM f
