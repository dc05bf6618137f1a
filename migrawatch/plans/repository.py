"""Jobs over the repository files of a fleet: each reads a folder of tables.

Every function takes ``(spark, folder)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.operators import (
    build, catalog, changelog, config, dependencies, facts, fingerprints, layout, naming, objects, similarity,
)
from migrawatch.session import new_shared_folder
from migrawatch.sources import changelogs
from migrawatch.sources.tables import read_table


def _tree(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.tree_of(read_table(spark, folder, "repo_files"))


def scan_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every SQL file of every cloned tree with its walk rank and line count."""
    return catalog.scan_scripts(read_table(spark, folder, "repo_files"))


def first_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The first CREATE SCHEMA of each repository and its migration login."""
    return catalog.first_schema(_tree(spark, folder))


def grant_roles(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct roles each repository's scripts grant to."""
    return catalog.grant_roles(_tree(spark, folder))


def required_roles(spark: SparkSession, folder: str) -> DataFrame:
    """The login and granted roles that must exist before migrations run."""
    return catalog.required_roles(_tree(spark, folder))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "repo_files")


def _config(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    files = config.properties_files(_tree(spark, folder))
    return files, config.read_config(files)


def read_config(spark: SparkSession, folder: str) -> DataFrame:
    """Every properties file as ordered line rows with key and value."""
    return _config(spark, folder)[1]


def classify_engine(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's database engine, or why it is rejected."""
    files, lines = _config(spark, folder)
    repo_ids = _files(spark, folder).select("repo_id").distinct()
    return config.classify_engine(repo_ids, files, lines)


def engine_census(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories per engine outcome across the fleet."""
    return config.engine_census(classify_engine(spark, folder))


def duplicate_config_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Properties keys defined more than once."""
    return config.duplicate_keys(_config(spark, folder)[1])


def plaintext_config_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Properties entries holding a plain-text credential (length only)."""
    return config.plaintext_credentials(_config(spark, folder)[1])


def patch_config(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's connection keys before and after patching, masked."""
    files, lines = _config(spark, folder)
    return config.patch_log(read_table(spark, folder, "runs"), files, lines)


def patched_config_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's patched properties file."""
    files, lines = _config(spark, folder)
    return config.patched_files(read_table(spark, folder, "runs"), files, lines)


def check_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Required paths each registered repository lacks."""
    return layout.check_layout(read_table(spark, folder, "repos"), _tree(spark, folder))


def pending_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Pending SQL scripts per registered repository; none is a usage error."""
    return layout.pending_inputs(read_table(spark, folder, "repos"), _files(spark, folder))


def overlay_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's tree with its input directory replaced by pending scripts."""
    return layout.overlay(_files(spark, folder))


def pending_tree_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What overlaying the pending scripts would change, per relative path."""
    return layout.pending_tree_diff(_files(spark, folder))


def ingest_repo_trees(spark: SparkSession, folder: str) -> DataFrame:
    """A clean keyed file table with each file's role, size and digest."""
    return layout.ingest_files(_files(spark, folder))


def pair_rollbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Naming check and forward/rollback pairing of input-directory scripts."""
    return naming.pair_rollbacks(_files(spark, folder)).select("repo_id", "path", "outcome", "partner")


def rollback_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository, how many forward scripts have a rollback."""
    return naming.rollback_coverage(naming.pair_rollbacks(_files(spark, folder)))


def script_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Numbering range, gaps and reuse of forward scripts per directory."""
    return naming.sequence_gaps(naming.pair_rollbacks(_files(spark, folder)))


def tree_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Which repository trees are new, changed, unchanged or removed."""
    return fingerprints.tree_fingerprints(_tree(spark, folder), read_table(spark, folder, "file_manifest"))


def duplicate_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """SQL scripts with byte-identical content across the fleet."""
    return fingerprints.duplicate_scripts(_tree(spark, folder))


def read_changelogs(spark: SparkSession, folder: str) -> DataFrame:
    """Every changelog XML file with its include paths and tags."""
    return changelogs.read_changelogs(_tree(spark, folder))


def first_tag(spark: SparkSession, folder: str) -> DataFrame:
    """The first tag of each master changelog's first include, or why not."""
    return changelog.first_tag(_tree(spark, folder))


def changelog_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Release tags declared per repository, flagged when in several files."""
    return changelog.changelog_tags(changelogs.read_changelogs(_tree(spark, folder)))


def orphan_changelogs(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog files no master changelog includes."""
    return changelog.orphan_changelogs(changelogs.read_changelogs(_tree(spark, folder)))


def changelog_include_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every changelog reachable from the master, with depth and status."""
    return changelog.include_closure(_tree(spark, folder))


def patch_build_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build files whose migration plugin lacks the driver dependency, patched."""
    return build.patch_build_files(_tree(spark, folder))


def write_patched_build_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the patched build file of every INJECTED repository."""
    patched = patch_build_files(spark, folder)
    patched.where(F.col("outcome") == "INJECTED").select("repo_id", "patched").write.mode("overwrite").parquet(
        os.path.join(out_dir, "patched_build_files")
    )
    return patched


def write_patched_config(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write every run's patched properties file and return the change log."""
    patched_config_files(spark, folder).write.mode("overwrite").parquet(os.path.join(out_dir, "patched_config"))
    return patch_config(spark, folder)


def write_file_table(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the keyed file table partitioned by origin; reruns replace it."""
    table = ingest_repo_trees(spark, folder)
    table.write.mode("overwrite").partitionBy("origin").parquet(os.path.join(out_dir, "files"))
    return spark.read.parquet(os.path.join(out_dir, "files"))


def role_grant_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Transitive role membership from the role-to-role grants of each repository."""
    return catalog.role_closure(catalog.role_grants(_tree(spark, folder))).select(
        "repo_id", "member", "role", F.col("hops").cast("int")
    )


def near_duplicate_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct but nearly identical SQL scripts across the fleet."""
    return similarity.near_duplicates(_tree(spark, folder))


def build_schema_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Tables and columns that the migration scripts create, with their types."""
    return objects.schema_catalog(_tree(spark, folder))


def write_schema_catalog(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the schema catalog as a table; a rerun replaces it."""
    build_schema_catalog(spark, folder).write.mode("overwrite").parquet(os.path.join(out_dir, "schema_catalog"))
    return spark.read.parquet(os.path.join(out_dir, "schema_catalog"))


def rollback_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    """Objects that migration scripts create and their rollbacks leave behind."""
    return dependencies.rollback_leftovers(_files(spark, folder))


def check_script_order(spark: SparkSession, folder: str) -> DataFrame:
    """Tables that scripts use before, or without, any script creating them."""
    return dependencies.script_order_problems(layout.overlaid_tree(_files(spark, folder)))


def edited_migrations(spark: SparkSession, folder: str) -> DataFrame:
    """Migration scripts edited, renamed or removed since the last snapshot."""
    return fingerprints.edited_scripts(_tree(spark, folder), read_table(spark, folder, "file_manifest"))


def refresh_script_facts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Schema, roles and lint violations per distinct script content, with the files that hold it.

    ``store`` keeps the facts between runs, so that only new contents are read.
    Without it, a new folder next to the checkpoints is used. ``is_new`` marks
    contents that the last snapshot of the trees lacks.
    """
    files = _files(spark, folder)
    known = facts.refresh_facts(spark, files, store or new_shared_folder(spark, "script-facts"))
    held = facts.sql_contents(files).select("repo_id", "origin", "path", "sha256").distinct()
    before = read_table(spark, folder, "file_manifest").select("sha256", F.lit(False).alias("is_new")).distinct()
    return (
        held.groupBy("sha256").agg(F.count("*").alias("files"))
        .join(known, "sha256")
        .join(before, "sha256", "left")
        .select("sha256", "files", F.coalesce("is_new", F.lit(True)).alias("is_new"), "schema_name", "roles", "violations")
    )
