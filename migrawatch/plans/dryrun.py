"""Dry-run jobs: apply the account change log, roll back to a tag, verify.

The base table is never modified; every job derives new DataFrames.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.operators import changes as ch
from migrawatch.sources.tables import IMAGE_COLUMNS, read_table

KEY = "account_id"
ROLLBACK_TAG = "rel-2026.04"


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    base = read_table(spark, folder, "accounts")
    log = read_table(spark, folder, "account_changes")
    return base, ch.classify_changes(base, log, KEY)


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts table after applying the whole change log."""
    base, classified = _inputs(spark, folder)
    return ch.state_from(base, classified, KEY)


def change_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every change that cannot apply, with KEY_EXISTS or KEY_MISSING."""
    _, classified = _inputs(spark, folder)
    return ch.conflicts(classified, KEY)


def rollback_to_tag(spark: SparkSession, folder: str, tag: str = ROLLBACK_TAG) -> DataFrame:
    """The fully applied table rolled back, with the supplied undo log, to ``tag``."""
    base, classified = _inputs(spark, folder)
    t = ch.tag_seq(classified, tag)
    return ch.rollback(ch.state_from(base, classified, KEY), classified, KEY, t)


def state_at(base: DataFrame, classified: DataFrame, t: int) -> DataFrame:
    return ch.state_from(base, classified.where(F.col("seq") <= t), KEY)


def verify_roundtrip(spark: SparkSession, folder: str, tag: str = ROLLBACK_TAG) -> DataFrame:
    """Rows that differ between the rolled-back table and the state at ``tag``."""
    base, classified = _inputs(spark, folder)
    t = ch.tag_seq(classified, tag)
    actual = ch.rollback(ch.state_from(base, classified, KEY), classified, KEY, t)
    return ch.multiset_diff(state_at(base, classified, t), actual)


def undo_log_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each supplied undo entry checked against the true inverse of its change."""
    _, classified = _inputs(spark, folder)
    return ch.check_undo_log(classified, KEY)


def state_at_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, active rows and balance total of the table at every tag."""
    base, classified = _inputs(spark, folder)
    return ch.states_at_tags(base, classified, KEY)


def release_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Changes per release tag by operation, with conflicts and key counts."""
    _, classified = _inputs(spark, folder)
    return ch.release_summary(classified, KEY)


def change_log_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts that each release changes most, to catch runaway updates before a dry run."""
    _, classified = _inputs(spark, folder)
    return ch.hot_keys(classified, KEY)


def row_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per applied change with its version and balances around it."""
    _, classified = _inputs(spark, folder)
    return ch.version_history(classified, KEY)


def _roundtrip_parts(spark: SparkSession, folder: str):
    base, classified = _inputs(spark, folder)
    tag = ch.first_tag_of_log(classified)
    t = ch.tag_seq(classified, tag)
    applied = ch.state_from(base, classified, KEY)
    rolled = ch.rollback(applied, classified, KEY, t)
    diff = ch.multiset_diff(state_at(base, classified, t), rolled)
    return classified, tag, t, applied, rolled, diff


def _summary(classified: DataFrame, tag: str, t: int, diff: DataFrame) -> DataFrame:
    counts = classified.agg(
        F.count_if("applied").cast("long").alias("applied"),
        F.count_if("conflict").cast("long").alias("conflicts"),
        F.count_if((F.col("seq") > t) & F.col("undo_op").isNull()).cast("long").alias("undo_missing"),
    )
    sides = diff.agg(
        F.coalesce(F.sum(F.when(F.col("side") == "missing", F.col("n"))), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.sum(F.when(F.col("side") == "unexpected", F.col("n"))), F.lit(0)).cast("long").alias("unexpected"),
    ).first()
    joined = counts.select(
        "*",
        F.lit(sides["missing"]).cast("long").alias("missing"),
        F.lit(sides["unexpected"]).cast("long").alias("unexpected"),
    )
    ok = (
        (F.col("conflicts") == 0) & (F.col("undo_missing") == 0)
        & (F.col("missing") == 0) & (F.col("unexpected") == 0)
    )
    return joined.select(
        "applied", "conflicts", F.lit(tag).alias("target_tag"), "undo_missing", "missing", "unexpected",
        F.when(ok, "PASSED").otherwise("FAILED").alias("status"),
    )


def dry_run_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Apply everything, roll back to the first tag, and say whether it restored."""
    classified, tag, t, _, _, diff = _roundtrip_parts(spark, folder)
    return _summary(classified, tag, t, diff)


def run_dry_run(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the applied table, conflicts, derived undo log, rolled-back table and diff.

    Each output is written under ``out_dir``; rerunning overwrites them.
    The summary is computed from the written tables, so it describes
    exactly what was stored.
    """
    classified, tag, t, applied, rolled, diff = _roundtrip_parts(spark, folder)
    outputs = {
        "applied": applied,
        "conflicts": ch.conflicts(classified, KEY),
        "undo_log": ch.derived_undo(classified, KEY),
        "rolled_back": rolled,
        "differences": diff,
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    stored_diff = spark.read.parquet(os.path.join(out_dir, "differences"))
    return _summary(classified, tag, t, stored_diff)


def _reverted(spark: SparkSession, folder: str, tag: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    base, classified = _inputs(spark, folder)
    after, upto = ch.release_range(read_table(spark, folder, "account_changes"), tag)
    return base, classified, ch.revert_range(classified, KEY, after, upto)


def revert_release(spark: SparkSession, folder: str, tag: str = ROLLBACK_TAG) -> DataFrame:
    """What taking the release ``tag`` back out would do to each account it changed."""
    return _reverted(spark, folder, tag)[2].select(
        KEY, "outcome", "changes", F.col("image.balance_cents").alias("balance_cents")
    )


def run_revert_release(spark: SparkSession, folder: str, out_dir: str, tag: str = ROLLBACK_TAG) -> DataFrame:
    """Write the table without the release ``tag`` and the accounts that keep its changes.

    ``reverted`` holds the whole table, in which later releases stay; ``blocked``
    holds the accounts that a later release changed again.
    """
    base, classified, reverted = _reverted(spark, folder, tag)
    state = ch.state_from(base, classified, KEY)
    ch.reverted_state(state, reverted, KEY).write.mode("overwrite").parquet(os.path.join(out_dir, "reverted"))
    blocked = reverted.where(F.col("outcome") == "BLOCKED").select(KEY, "changes", "image.*")
    blocked.write.mode("overwrite").parquet(os.path.join(out_dir, "blocked"))
    return revert_release(spark, folder, tag)


def squash_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The change log as at most one change per account, for releases that apply quickly."""
    log = ch.squashed(*_inputs(spark, folder), KEY)
    return log.select(KEY, "op", *[F.col(f"after.{c}").alias(c) for c in IMAGE_COLUMNS], "changes")


def run_squash_change_log(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the squashed change log and the undo log that takes it back exactly."""
    log = ch.squashed(*_inputs(spark, folder), KEY)
    log.select(KEY, "op", "after", "changes").write.mode("overwrite").parquet(os.path.join(out_dir, "squashed"))
    ch.squashed_undo(log, KEY).write.mode("overwrite").parquet(os.path.join(out_dir, "squashed_undo"))
    return squash_change_log(spark, folder)
