"""Changelog graph: the master, its first tag, tag inventory, orphans, closure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawatch.functions.paths import MASTER_DIR, SCHEMA_DIR, directly_in, is_xml, normalize_path
from migrawatch.session import cut_lineage, store_step
from migrawatch.sources.changelogs import parse_changelog


def masters(tree: DataFrame, master_dir: str = MASTER_DIR) -> DataFrame:
    """The master changelog of each repo: its first ``.xml`` by name in the master dir."""
    return (
        tree.where(directly_in("path", master_dir) & is_xml("path"))
        .groupBy("repo_id")
        .agg(F.min("path").alias("master"))
    )


def parsed_files(tree: DataFrame) -> DataFrame:
    """``repo_id, path, found, x`` of every distinct file: whether it is text, and its parsed form.

    Bodies are parsed where they are read, so that only the short result is
    shuffled. A text without ``<`` cannot be XML and is not sent to the parser.
    """
    text = F.when(F.col("content").contains("<"), F.col("content")).when(F.col("content").isNotNull(), "")
    return tree.select(
        "repo_id", "path", F.col("content").isNotNull().alias("found"), parse_changelog(text).alias("x")
    ).dropDuplicates(["repo_id", "path"])


def first_tag(tree: DataFrame, master_dir: str = MASTER_DIR) -> DataFrame:
    """First tag of the master's first include, or the reason there is none.

    Only files in the master folder and the included files are parsed. The paths
    of the latter, one per repository, are stored first, so that Spark knows
    their size when it looks for them in the tree.
    """
    repos = tree.select("repo_id").distinct()
    heads = parsed_files(tree.where(directly_in("path", master_dir) & is_xml("path")))
    resolved = store_step(
        masters(tree, master_dir)
        .join(heads.withColumnRenamed("path", "master"), ["repo_id", "master"], "left")
        .select(
            "repo_id", "master", F.col("x").alias("mx"),
            normalize_path(F.try_element_at(F.col("x.root_includes"), F.lit(1))).alias("target"),
        )
    )
    wanted = resolved.select("repo_id", F.col("target").alias("path"))
    included = parsed_files(tree.join(wanted, ["repo_id", "path"], "left_semi")).where("found").select(
        "repo_id", F.col("path").alias("target"), "found", F.col("x").alias("ix")
    )
    resolved = resolved.join(included, ["repo_id", "target"], "left")
    reason = (
        F.when(F.col("master").isNull(), "NO_MASTER")
        .when(~F.col("mx.parse_ok"), "BAD_MASTER")
        .when(F.size("mx.root_includes") == 0, "NO_INCLUDES")
        .when(F.col("found").isNull(), "INCLUDE_MISSING")
        .when(~F.col("ix.parse_ok"), "BAD_INCLUDE")
        .when(F.size("ix.root_tags") == 0, "NO_TAG")
    )
    out = repos.join(resolved, "repo_id", "left").select(
        "repo_id", reason.alias("reason"), F.try_element_at(F.col("ix.root_tags"), F.lit(1)).alias("_tag")
    )
    return out.select("repo_id", F.when(F.col("reason").isNull(), F.col("_tag")).alias("tag"), "reason")


def changelog_tags(changelogs: DataFrame) -> DataFrame:
    """Every declared tag per repo with its count, files and first file."""
    tags = changelogs.where("parse_ok").select("repo_id", "path", F.explode("tags").alias("tag"))
    return tags.groupBy("repo_id", "tag").agg(
        F.count(F.lit(1)).cast("int").alias("occurrences"),
        F.countDistinct("path").cast("int").alias("files"),
        F.min("path").alias("first_path"),
    )


def orphan_changelogs(
    changelogs: DataFrame, master_dir: str = MASTER_DIR, schema_dir: str = SCHEMA_DIR
) -> DataFrame:
    """Changelog files that no master changelog of their repo includes."""
    in_master = directly_in("path", master_dir)
    included = (
        changelogs.where(in_master & F.col("parse_ok"))
        .select("repo_id", F.explode("includes").alias("inc"))
        .select("repo_id", normalize_path("inc").alias("path"))
        .distinct()
    )
    candidates = changelogs.where(F.col("path").startswith(schema_dir) & ~in_master).select("repo_id", "path")
    return candidates.join(included, ["repo_id", "path"], "left_anti")


def include_closure(tree: DataFrame, master_dir: str = MASTER_DIR) -> DataFrame:
    """Every changelog reachable from each master, at its least depth, with status.

    Breadth-first: files are parsed once, then each round turns the include
    elements of newly reached files into targets and keeps those not seen
    before, until nothing new is reached. Each round is checkpointed to the
    shared checkpoint folder to keep plans small.
    """
    files = cut_lineage(parsed_files(tree))
    frontier = masters(tree, master_dir).select("repo_id", F.col("master").alias("path"), F.lit(0).alias("depth"))
    reached = None
    while True:
        parsed = frontier.join(files, ["repo_id", "path"], "left").select(
            "repo_id",
            "path",
            "depth",
            F.coalesce("found", F.lit(False)).alias("exists"),
            "x",
        )
        step = parsed.select(
            "repo_id",
            "path",
            "depth",
            F.when(~F.col("exists"), "MISSING").when(F.col("x.parse_ok"), "OK").otherwise("BAD").alias("status"),
            F.when(F.col("x.parse_ok"), F.col("x.includes")).alias("includes"),
        )
        step = cut_lineage(step)
        level = step.select("repo_id", "path", "depth", "status")
        reached = level if reached is None else reached.unionByName(level)
        reached = cut_lineage(reached)
        targets = (
            step.select("repo_id", "depth", F.explode("includes").alias("inc"))
            .select("repo_id", normalize_path("inc").alias("path"), (F.col("depth") + 1).alias("depth"))
            .groupBy("repo_id", "path")
            .agg(F.min("depth").alias("depth"))
        )
        frontier = cut_lineage(targets.join(reached.select("repo_id", "path"), ["repo_id", "path"], "left_anti"))
        if frontier.isEmpty():
            return reached
