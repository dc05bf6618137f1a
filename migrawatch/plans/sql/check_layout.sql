-- Required paths each registered repository lacks.
WITH tree AS (SELECT repo_id, path FROM repo_files WHERE origin = 'tree'),
items AS (
    SELECT r.repo_id,
           coalesce(bool_or(t.path = 'src/main/resources/db/liquibase.properties'), false) AS properties,
           coalesce(bool_or(starts_with(t.path, 'src/main/resources/db/schema/master-changelog/')), false) AS master_dir,
           coalesce(bool_or(t.path = 'src/main/resources/Validator/RulesContracts/validation-rules.yaml'), false) AS ruleset
    FROM repos r LEFT JOIN tree t USING (repo_id) GROUP BY r.repo_id
)
SELECT repo_id, 'properties' AS item FROM items WHERE NOT properties
UNION ALL SELECT repo_id, 'master_dir' FROM items WHERE NOT master_dir
UNION ALL SELECT repo_id, 'ruleset' FROM items WHERE NOT ruleset
