"""Facts per script content: right for each content, and read once."""

import os

from pyspark.sql import functions as F

from migrawatch.functions.text import sha256_hex
from migrawatch.operators import catalog, facts, lint
from migrawatch.plans import repository
from migrawatch.sources.tables import read_table


def test_facts_equal_those_of_single_script_repositories(spark, sf001, scratch_dir):
    found = {r.sha256: r for r in repository.refresh_script_facts(spark, sf001, f"{scratch_dir}/store").collect()}
    files = read_table(spark, sf001, "repo_files").where("content IS NOT NULL AND lower(path) LIKE '%.sql'")
    rows = files.select("repo_id", "origin", "path", sha256_hex("content").alias("sha"), "content").distinct().collect()
    assert {k: r.files for k, r in found.items()} == {
        k: sum(r.sha == k for r in rows) for k in {r.sha for r in rows}
    }
    known = {r.sha256 for r in read_table(spark, sf001, "file_manifest").collect()}
    assert all(r.is_new == (k not in known) for k, r in found.items())
    for row in rows[:: max(1, len(rows) // 12)]:
        tree = spark.createDataFrame([(1, lint.INPUT_DIR + "x.sql", row.content)], "repo_id long, path string, content string")
        checks = lint.lint(lint.scanned(lint.lint_inputs(tree))).where("NOT passed AND rule_id <> 'primary_key'")
        assert found[row.sha][3:] == (
            catalog.first_schema(tree).first().schema_name,
            sorted(r.role for r in catalog.grant_roles(tree).collect()),
            checks.count(),
        )


def test_only_new_contents_are_read_again(spark, sf001, scratch_dir):
    store = f"{scratch_dir}/store"
    files = read_table(spark, sf001, "repo_files").where("path LIKE '%.sql' AND repo_id % 4 = 0")
    first = facts.refresh_facts(spark, files, store)
    assert facts.refresh_facts(spark, files, store).count() == first.count()
    assert os.listdir(store) == ["version=0"]
    edited = files.limit(1).withColumn("content", F.lit("CREATE SCHEMA fresh; GRANT ALL ON x TO b, a;"))
    both = facts.refresh_facts(spark, files.unionByName(edited), store)
    assert both.count() == first.count() + 1
    assert list(map(tuple, spark.read.parquet(f"{store}/version=1").select("schema_name", "roles").collect())) == [
        ("fresh", ["a", "b"])
    ]
