"""Facts about SQL scripts, kept once per distinct content.

A fleet holds many copies of the same scripts, and most stay as they are between
two audits. Facts depend on a script's content alone, so they are stored by its
digest and only contents never seen before are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.functions.paths import INPUT_DIR, is_sql
from migrawatch.functions.text import sha256_hex
from migrawatch.operators import catalog, lint
from migrawatch.session import complete_versions, store_step

COLUMNS = "sha256 string, schema_name string, roles array<string>, violations long, tables array<string>, key_tables array<string>"


def sql_contents(repo_files: DataFrame) -> DataFrame:
    """``repo_id, origin, path, sha256, content`` of every SQL script with text."""
    return repo_files.where(is_sql("path") & F.col("content").isNotNull()).select(
        "repo_id", "origin", "path", sha256_hex("content").alias("sha256"), "content"
    )


def extract_facts(contents: DataFrame) -> DataFrame:
    """Facts of distinct ``sha256, content`` rows, in the columns of ``COLUMNS``.

    Each content is looked at as the only script of a repository of its own, by the
    operators that look at real ones. ``violations`` leaves out the rule about
    primary keys, which another script may add; ``tables`` (created) and
    ``key_tables`` (given a primary key) hold what that rule needs.
    """
    alone = store_step(contents.select(
        F.col("sha256").alias("repo_id"), F.lit(f"{INPUT_DIR}script.sql").alias("path"), "content"
    ))
    schemas = catalog.first_schema(alone).select("repo_id", "schema_name")
    roles = catalog.grant_roles(alone).groupBy("repo_id").agg(F.sort_array(F.collect_list("role")).alias("roles"))
    scans = lint.scanned(lint.lint_inputs(alone))
    violations = lint.lint(scans).where(~F.col("passed") & (F.col("rule_id") != "primary_key"))
    tables = scans.select(
        "repo_id",
        F.transform("s.creates", lambda c: F.upper(c["table_name"])).alias("tables"),
        F.col("s.pk_tables").alias("key_tables"),
    )
    none = F.array().cast("array<string>")
    return (
        schemas.join(roles, "repo_id", "left")
        .join(violations.groupBy("repo_id").agg(F.count("*").alias("violations")), "repo_id", "left")
        .join(tables, "repo_id", "left")
        .select(
            F.col("repo_id").alias("sha256"), "schema_name", F.coalesce("roles", none).alias("roles"),
            F.coalesce("violations", F.lit(0)).alias("violations"),
            F.coalesce("tables", none).alias("tables"), F.coalesce("key_tables", none).alias("key_tables"),
        )
    )


def stored_facts(spark: SparkSession, store: str) -> DataFrame:
    """All facts in ``store``; empty if nothing was stored yet."""
    versions = [f"{store}/version={n}" for n in complete_versions(spark, store)]
    return spark.read.schema(COLUMNS).parquet(*versions) if versions else spark.createDataFrame([], COLUMNS)


def refresh_facts(spark: SparkSession, repo_files: DataFrame, store: str) -> DataFrame:
    """Add the facts of contents that ``store`` lacks, and return all stored facts.

    Every refresh with new contents writes one more folder. One that stopped
    halfway is ignored by readers and written again by the next refresh.
    """
    scripts = sql_contents(repo_files)
    new = store_step(scripts.select("sha256").distinct().join(stored_facts(spark, store).select("sha256"), "sha256", "left_anti"))
    if not new.isEmpty():
        contents = scripts.join(new, "sha256", "left_semi").select("sha256", "content").dropDuplicates(["sha256"])
        number = max(complete_versions(spark, store), default=-1) + 1
        extract_facts(contents).write.mode("overwrite").parquet(f"{store}/version={number}")
    return stored_facts(spark, store)
