"""Tree fingerprints and content duplicates.

A tree's fingerprint is the SHA-256 of its ``path:hash`` lines in path order,
joined by newlines. SHA-256 cannot be merged from partial results, so each
repo's lines have to be hashed in order by one task; the job makes that a
stream: rows are hash-partitioned by repo, sorted inside each partition, and
fed through an incremental digest batch by batch. No repo's list is ever
materialised in memory, and only ``(repo_id, path, hash)`` is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawatch.functions.paths import INPUT_DIR, is_sql
from migrawatch.functions.text import sha256_hex, utf8_length

_OUT = "repo_id long, fingerprint string"


def _digest_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, digest, first = None, None, True
    out_ids: list[int] = []
    out_fps: list[str] = []
    for batch in batches:
        repo_ids = batch["repo_id"].to_numpy()
        lines = (batch["path"] + ":" + batch["hash"]).to_numpy()
        for rid, line in zip(repo_ids, lines):
            if rid != current:
                if digest is not None:
                    out_ids.append(int(current))
                    out_fps.append(digest.hexdigest())
                current, digest, first = rid, hashlib.sha256(), True
            if not first:
                digest.update(b"\n")
            digest.update(line.encode("utf-8"))
            first = False
        if len(out_ids) >= 10_000:
            yield pd.DataFrame({"repo_id": out_ids, "fingerprint": out_fps})
            out_ids, out_fps = [], []
    if digest is not None:
        out_ids.append(int(current))
        out_fps.append(digest.hexdigest())
    if out_ids:
        yield pd.DataFrame({"repo_id": out_ids, "fingerprint": out_fps})


def fingerprint(listing: DataFrame) -> DataFrame:
    """``repo_id, fingerprint`` of a ``(repo_id, path, hash)`` listing."""
    ordered = listing.repartition("repo_id").sortWithinPartitions("repo_id", "path")
    return ordered.select("repo_id", "path", "hash").mapInPandas(_digest_sorted, _OUT)


def current_listing(tree: DataFrame) -> DataFrame:
    """Distinct tree files with content, as ``(repo_id, path, hash)``."""
    return (
        tree.where(F.col("content").isNotNull())
        .select("repo_id", "path", sha256_hex("content").alias("hash"))
        .dropDuplicates(["repo_id", "path"])
    )


def tree_fingerprints(tree: DataFrame, manifest: DataFrame) -> DataFrame:
    """NEW, CHANGED, UNCHANGED or REMOVED per repo against the last snapshot."""
    current = fingerprint(current_listing(tree))
    previous = fingerprint(
        manifest.select("repo_id", "path", F.col("sha256").alias("hash")).dropDuplicates(["repo_id", "path"])
    ).withColumnRenamed("fingerprint", "previous")
    joined = current.join(previous, "repo_id", "full_outer")
    outcome = (
        F.when(F.col("previous").isNull(), "NEW")
        .when(F.col("fingerprint").isNull(), "REMOVED")
        .when(F.col("fingerprint") != F.col("previous"), "CHANGED")
        .otherwise("UNCHANGED")
    )
    return joined.select("repo_id", "fingerprint", "previous", outcome.alias("outcome"))


def duplicate_scripts(tree: DataFrame) -> DataFrame:
    """Byte-identical SQL scripts across the fleet, grouped by content digest."""
    scripts = (
        tree.where(is_sql("path") & F.col("content").isNotNull())
        .select("repo_id", "path", sha256_hex("content").alias("sha256"), utf8_length("content").alias("n_bytes"))
        .dropDuplicates(["repo_id", "path"])
    )
    return (
        scripts.groupBy("sha256")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.countDistinct("repo_id").alias("repos"),
            F.first("n_bytes").alias("n_bytes"),
        )
        .where(F.col("files") >= 2)
        .select("sha256", F.col("files").cast("long"), F.col("repos").cast("long"), F.col("n_bytes").cast("long"))
    )


def edited_scripts(tree: DataFrame, manifest: DataFrame, input_dir: str = INPUT_DIR) -> DataFrame:
    """Migration scripts of the last snapshot that no longer lie unchanged at their path.

    ``change`` is EDITED, RENAMED (``new_path`` is the least new path with the old
    content) or REMOVED.
    """
    is_script = F.col("path").startswith(input_dir) & is_sql("path")
    current = (
        tree.where(is_script).select("repo_id", "path", sha256_hex("content").alias("hash"))
        .dropDuplicates(["repo_id", "path"])
    )
    old = manifest.where(is_script).select("repo_id", "path", "sha256").dropDuplicates(["repo_id", "path"])
    moved = (
        current.join(old, ["repo_id", "path"], "left_anti")
        .groupBy("repo_id", F.col("hash").alias("sha256"))
        .agg(F.min("path").alias("new_path"))
    )
    here = current.withColumn("here", F.lit(True))
    gone = old.join(here, ["repo_id", "path"], "left").where(~F.col("sha256").eqNullSafe(F.col("hash")))
    change = F.when(F.col("here"), "EDITED").when(F.col("new_path").isNotNull(), "RENAMED").otherwise("REMOVED")
    return gone.join(moved, ["repo_id", "sha256"], "left").select(
        "repo_id", "path", change.alias("change"), F.when(F.col("here").isNull(), F.col("new_path")).alias("new_path")
    )
