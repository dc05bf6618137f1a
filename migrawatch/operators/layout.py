"""Repository layout: required paths, pending scripts, overlay and file roles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrawatch.functions.paths import (
    BUILD_FILE,
    INPUT_DIR,
    MASTER_DIR,
    PROPERTIES_FILE,
    RULESET_FILE,
    SCHEMA_DIR,
    directly_in,
    is_sql,
    is_xml,
)
from migrawatch.functions.text import sha256_hex, utf8_length

REQUIRED_ITEMS = ["properties", "master_dir", "ruleset"]


def check_layout(repos: DataFrame, tree: DataFrame) -> DataFrame:
    """``(repo_id, item)`` for every required path a registered repo lacks.

    Presence is a partial-then-final ``bool_or`` per repo over paths only;
    file bodies never move.
    """
    p = F.col("path")
    present = tree.groupBy("repo_id").agg(
        F.bool_or(p == PROPERTIES_FILE).alias("properties"),
        F.bool_or(p.startswith(MASTER_DIR)).alias("master_dir"),
        F.bool_or(p == RULESET_FILE).alias("ruleset"),
    )
    joined = repos.select("repo_id").join(present, "repo_id", "left")
    missing = F.filter(
        F.array(
            *[F.when(~F.coalesce(F.col(i), F.lit(False)), F.lit(i)) for i in REQUIRED_ITEMS]
        ),
        lambda x: x.isNotNull(),
    )
    return joined.select("repo_id", F.explode(missing).alias("item"))


def pending_sql(repo_files: DataFrame) -> DataFrame:
    """Pending ``.sql`` rows (any case, any depth), content possibly null."""
    return repo_files.where((F.col("origin") == "pending") & is_sql("path")).select(
        "repo_id", "path", "content"
    )


def pending_inputs(repos: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Pending script count per registered repo; zero is a usage error."""
    counts = pending_sql(repo_files).groupBy("repo_id").agg(F.countDistinct("path").alias("pending_count"))
    joined = repos.select("repo_id").join(counts, "repo_id", "left")
    n = F.coalesce(F.col("pending_count"), F.lit(0)).cast("long")
    return joined.select("repo_id", n.alias("pending_count"), (n == 0).alias("usage_error"))


def overlay(repo_files: DataFrame, input_dir: str = INPUT_DIR) -> DataFrame:
    """Each repo's tree with its input directory replaced by its pending scripts.

    Only repos with a pending ``.sql`` row are changed: every tree row under
    the input directory goes, and each pending ``.sql`` row comes in at the
    input directory plus its pending path. Pending non-SQL files are never
    copied. Output: ``repo_id, path, source, content``, one row per path.
    """
    return _overlaid_rows(repo_files, input_dir).dropDuplicates(["repo_id", "path"])


def _overlaid_rows(repo_files: DataFrame, input_dir: str) -> DataFrame:
    pending = pending_sql(repo_files)
    with_pending = pending.select("repo_id").distinct().withColumn("_replace", F.lit(True))
    tree = (
        repo_files.where(F.col("origin") == "tree")
        .select("repo_id", "path", "content")
        .join(with_pending, "repo_id", "left")
        .where(~(F.coalesce(F.col("_replace"), F.lit(False)) & F.col("path").startswith(input_dir)))
        .select("repo_id", "path", F.lit("tree").alias("source"), "content")
    )
    incoming = pending.select(
        "repo_id", F.concat(F.lit(input_dir), F.col("path")).alias("path"), F.lit("pending").alias("source"), "content"
    )
    return tree.unionByName(incoming)


def overlaid_tree(repo_files: DataFrame, input_dir: str = INPUT_DIR) -> DataFrame:
    """The overlaid tree as ``repo_id, path, content``.

    Rows that the input repeats stay repeated, so that readers can reduce the
    contents before anything is shuffled.
    """
    return _overlaid_rows(repo_files, input_dir).select("repo_id", "path", "content")


def pending_tree_diff(repo_files: DataFrame, input_dir: str = INPUT_DIR) -> DataFrame:
    """What the overlay would do per relative path: NEW, SAME, MODIFIED, DROPPED.

    Contents are compared by SHA-256 computed before the shuffle, so only
    digests travel to the join.
    """
    pending = (
        pending_sql(repo_files)
        .select("repo_id", F.col("path").alias("rel"), sha256_hex("content").alias("p_hash"), F.lit(True).alias("p"))
        .dropDuplicates(["repo_id", "rel"])
    )
    tree = (
        repo_files.where((F.col("origin") == "tree") & F.col("path").startswith(input_dir))
        .select(
            "repo_id",
            F.substring(F.col("path"), len(input_dir) + 1, 1 << 30).alias("rel"),
            sha256_hex("content").alias("t_hash"),
            F.lit(True).alias("t"),
        )
        .dropDuplicates(["repo_id", "rel"])
        .join(pending.select("repo_id").distinct(), "repo_id", "left_semi")
    )
    joined = pending.join(tree, ["repo_id", "rel"], "full_outer")
    change = (
        F.when(F.col("p").isNull(), "DROPPED")
        .when(F.col("t").isNull(), "NEW")
        .when(F.col("p_hash").eqNullSafe(F.col("t_hash")), "SAME")
        .otherwise("MODIFIED")
    )
    return joined.select("repo_id", "rel", change.alias("change"))


def file_kind(origin: Column, path: Column) -> Column:
    """The role of a file in the migration layout."""
    tree_kind = (
        F.when(path == PROPERTIES_FILE, "properties")
        .when(is_xml(path) & directly_in(path, MASTER_DIR), "master")
        .when(is_xml(path) & path.startswith(SCHEMA_DIR), "changelog")
        .when(path == RULESET_FILE, "ruleset")
        .when(path == BUILD_FILE, "build")
        .when(is_sql(path) & path.startswith(INPUT_DIR), "input_sql")
        .when(is_sql(path), "other_sql")
        .otherwise("other")
    )
    pending_kind = F.when(is_sql(path), "pending_sql").otherwise("other")
    return F.when(origin == "tree", tree_kind).when(origin == "pending", pending_kind).otherwise("other")


def ingest_files(repo_files: DataFrame) -> DataFrame:
    """One row per ``(repo_id, origin, path)`` with kind, size and digest."""
    return (
        repo_files.select(
            "repo_id",
            "origin",
            "path",
            file_kind(F.col("origin"), F.col("path")).alias("kind"),
            utf8_length("content").alias("n_bytes"),
            sha256_hex("content").alias("sha256"),
        )
        .dropDuplicates(["repo_id", "origin", "path"])
    )
