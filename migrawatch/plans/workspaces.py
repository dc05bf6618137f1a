"""Workspaces: load cloned repositories from real folders and make trees ready to migrate."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.functions.paths import BUILD_FILE, PROPERTIES_FILE
from migrawatch.operators import build, catalog, config, layout
from migrawatch.sources.folders import read_files
from migrawatch.sources.tables import read_table


def load_workspaces(spark: SparkSession, repo_folder: str, run_folder: str, table: str) -> DataFrame:
    """Load cloned repositories and the report folders of runs into one table of files.

    ``repo_folder`` and ``run_folder`` hold one folder per repository and run, named
    by its id. ``table`` gets one row per file: ``source`` (``repo`` or ``run``),
    ``owner_id``, ``path``, ``n_bytes`` and ``content``, null where the bytes are no
    UTF-8 text. Loading again replaces the table.
    """
    read_files(spark, {"repo": repo_folder, "run": run_folder}).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def as_repo_files(loaded: DataFrame) -> DataFrame:
    """The cloned trees of ``load_workspaces`` in the shape of the ``repo_files`` table."""
    return loaded.where(F.col("source") == "repo").select(
        F.col("owner_id").alias("repo_id"), F.lit("tree").alias("origin"), "path", "content"
    )


def _parts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The verdict per repository, the latest runs, the file table and the parsed properties."""
    repos, files = read_table(spark, folder, "repos"), read_table(spark, folder, "repo_files")
    runs = read_table(spark, folder, "runs")
    latest = runs.groupBy("repo_id").agg(
        F.max_by(F.struct(*[c for c in runs.columns if c != "repo_id"]), F.struct("started_at", "run_id")).alias("r")
    ).select("repo_id", "r.*")
    tree = catalog.tree_of(files)
    properties = config.properties_files(tree)
    lines = config.read_config(properties)

    absent = layout.check_layout(repos, tree).where(F.col("item").isin("properties", "master_dir"))
    engines = config.classify_engine(tree.select("repo_id").distinct(), properties, lines)
    built = build.patch_build_files(tree).select("repo_id", F.col("outcome").alias("build"))
    changed = config.changed_keys(latest, properties, lines)
    joined = (
        layout.pending_inputs(repos, files)
        .join(latest.select("repo_id", "run_id"), "repo_id")
        .join(absent.select("repo_id", F.lit(True).alias("incomplete")).distinct(), "repo_id", "left")
        .join(engines.select("repo_id", "accepted"), "repo_id", "left")
        .join(built, "repo_id", "left")
        .join(changed, ["repo_id", "run_id"], "left")
    )
    blocked_at = (
        F.when(F.col("usage_error"), "input-check")
        .when(F.col("incomplete"), "clone")
        .when(~F.coalesce("accepted", F.lit(False)), "engine-guard")
        .when(F.col("build").isNull() | (F.col("build") == "ERROR"), "pom-driver-inject")
    )
    verdicts = joined.select("repo_id", "run_id", blocked_at.alias("blocked_at"), "build", "changed_keys")
    return verdicts, latest, files, lines


def prepare_workspaces(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository with a run: what stops its preparation, or how its prepared tree looks.

    Preparation puts the pending scripts into the tree, adds the database driver to
    the build file and patches the connection of the latest run.
    """
    verdicts, _, files, _ = _parts(spark, folder)
    trees = layout.overlay(files).groupBy("repo_id").agg(
        F.count("*").alias("files"), F.count_if(F.col("source") == "pending").alias("scripts")
    )
    ready = F.col("blocked_at").isNull()
    return verdicts.join(trees, "repo_id", "left").select(
        "repo_id", "run_id", "blocked_at",
        F.when(ready, F.col("files")).alias("files"),
        F.when(ready, F.col("scripts")).alias("scripts"),
        F.when(ready, F.col("build") == "INJECTED").alias("driver_added"),
        F.when(ready, F.col("changed_keys")).alias("changed_keys"),
    )


def write_prepared_workspaces(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the prepared trees and the blocked repositories; a rerun replaces both.

    ``trees`` holds ``repo_id, path, content`` of every file. Its properties files
    carry the real connection, so the table needs the same protection as ``runs``.
    """
    verdicts, latest, files, lines = _parts(spark, folder)
    ready = verdicts.where(F.col("blocked_at").isNull()).select("repo_id")
    tree = catalog.tree_of(files)
    patched = build.patch_build_files(tree).select("repo_id", F.lit(BUILD_FILE).alias("path"), F.col("patched").alias("new"))
    connected = config.patched_files(latest, config.properties_files(tree), lines).join(
        latest.select("repo_id", "run_id"), "run_id"
    ).select("repo_id", F.lit(PROPERTIES_FILE).alias("path"), F.col("content").alias("new"))
    (
        layout.overlay(files)
        .join(ready, "repo_id", "left_semi")
        .join(patched.unionByName(connected), ["repo_id", "path"], "left")
        .select("repo_id", "path", F.coalesce("new", "content").alias("content"))
        .write.mode("overwrite").parquet(os.path.join(out_dir, "trees"))
    )
    verdicts.where(F.col("blocked_at").isNotNull()).select("repo_id", "run_id", "blocked_at").write.mode(
        "overwrite"
    ).parquet(os.path.join(out_dir, "blocked"))
    return prepare_workspaces(spark, folder)
