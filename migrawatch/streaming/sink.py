"""A keyed table fed by micro-batches, safe to replay.

Each micro-batch is written to its own ``batch_id=N`` folder with overwrite,
so replaying a batch after a restart rewrites the same folder instead of
adding rows. Readers fold all batches with the job's own merge, which must
be idempotent (``min``, ``max``, ``bool_or``, latest-wins), to get the
current state of every key.

A long-running table is compacted now and then: a snapshot next to it holds
the folded rows of all batches up to a number, and readers take the newest
finished snapshot and the batches after it. Each batch is therefore read once,
also when it is replayed later, and a stop halfway leaves the earlier snapshot
in use. Nothing is deleted; batches up to the snapshot may be archived.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.session import complete_versions


def upsert_batches(table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))

    return write


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the newest snapshot and of all later batches, with their ``batch_id``."""
    upto = max(complete_versions(spark, _snapshots(table)), default=None)
    if upto is None:
        return spark.read.parquet(table)
    snapshot = spark.read.parquet(f"{_snapshots(table)}/version={upto}").withColumn("batch_id", F.lit(upto))
    later = [n for n in complete_versions(spark, table, "batch_id") if n > upto]
    if not later:
        return snapshot
    batches = spark.read.option("basePath", table).parquet(*[f"{table}/batch_id={n}" for n in later])
    return snapshot.unionByName(batches)


def _snapshots(table: str) -> str:
    return f"{table.rstrip('/')}_snapshots"


def compact(spark: SparkSession, table: str, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Fold the newest snapshot and all finished batches after it into a new snapshot.

    ``fold`` merges rows of the same key and returns the columns of a batch.
    Batches that arrive meanwhile wait for the next compaction.
    """
    newest = max(complete_versions(spark, table, "batch_id"), default=None)
    if newest is None or newest in complete_versions(spark, _snapshots(table)):
        return
    rows = read_current(spark, table).where(F.col("batch_id") <= newest)
    fold(rows).write.mode("overwrite").parquet(f"{_snapshots(table)}/version={newest}")


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the one from the latest batch."""
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    return rows.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r")
    ).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
