"""Near-duplicate SQL scripts by an exact similarity join.

Each distinct script content becomes the set of its word 3-shingles. If the
shingles of all sets are put in one fixed order, two sets that are similar
enough share several of the first few shingles of each. So only contents that
meet there are compared, and no pair is missed. The order puts rare shingles
first, which few contents share. Whole sets are fetched only for pairs that
share enough of their first shingles. Identical contents are collapsed first,
so copies never multiply the comparisons; script pairs are expanded only for
verified content pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from migrawatch.functions.paths import is_sql
from migrawatch.functions.text import sha256_hex
from migrawatch.session import store_step

MIN_SHINGLES = 5
# Shingles are counted by so many groups of hashes, which bounds what every task has to hold.
COUNTERS = 1 << 20
# Contents that a task reads at once.
CONTENTS_AT_ONCE = 1000
# Guards limits computed in floating point against rounding.
SLACK = 1e-6

_WORD = re.compile(rb"[a-z0-9_]+")
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def words_of(content: Column) -> Column:
    """Lower-cased maximal runs of ASCII letters, digits and ``_``."""
    return F.transform(F.regexp_extract_all(content, F.lit("[A-Za-z0-9_]+"), 0), lambda w: F.lower(w))


def shingles(words: Column) -> Column:
    """Distinct 3-word shingles: the words zipped with themselves shifted by one and two."""
    n = F.size(words)
    k = F.greatest(n - 2, F.lit(0))
    triples = F.arrays_zip(F.slice(words, 1, k), F.slice(words, 2, k), F.slice(words, 3, k))
    return F.when(n >= 3, F.array_distinct(F.transform(
        triples, lambda t: F.concat_ws(" ", t.getField("0"), t.getField("1"), t.getField("2"))
    ))).otherwise(F.array().cast("array<string>"))


def shingle_hashes(contents: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct 3-word shingles of each content, and the content each belongs to."""
    words = [_WORD.findall(content.encode("utf-8", "replace").lower()) for content in contents]
    owner = np.repeat(np.arange(len(words)), [len(found) for found in words])
    flat = np.empty(len(owner), object)
    flat[:] = [word for found in words for word in found]
    codes, distinct = pd.factorize(flat)
    hashes = pd.util.hash_array(distinct, categorize=False)[codes]
    count = max(0, len(hashes) - 2)
    found = sum(hashes[k : k + count] * _PLACES[k] for k in range(3))
    inside = owner[:count] == owner[2:]
    rows = pd.DataFrame({"owner": owner[:count][inside], "shingle": found[inside]}).drop_duplicates()
    return rows["owner"].to_numpy(), rows["shingle"].to_numpy()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, CONTENTS_AT_ONCE):
            part = batch.slice(start, CONTENTS_AT_ONCE)
            yield part, *shingle_hashes(part.column("content").to_pylist())


def count_shingles(contents: DataFrame) -> np.ndarray:
    """How many shingles of all contents fall on each counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for _, _, found in _read(batches):
            total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["counter", "count"])

    counted = contents.select("content").mapInArrow(run, "counter int, count long")
    rows = counted.groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    total = np.zeros(COUNTERS, np.int64)
    total[rows.column("counter").to_numpy()] = rows.column("count").to_numpy()
    return total


def first_shingles(contents: DataFrame, counts: np.ndarray, threshold: float) -> DataFrame:
    """``cid``, ``shingle`` and the size ``n`` of the set, for the first shingles of each content.

    They are so many that a set which shares none of them is less than ``threshold`` similar.
    """
    held = contents.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, owner, found in _read(batches):
            order = np.lexsort([found, held.value[(found % np.uint64(COUNTERS)).astype(np.int64)], owner])
            owner, found = owner[order], found[order]
            sizes = np.bincount(owner, minlength=part.num_rows)
            place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
            first = (place < first_count(sizes, threshold)[owner]) & (sizes[owner] >= MIN_SHINGLES)
            yield pa.RecordBatch.from_arrays(
                [part.column("cid").take(pa.array(owner[first])), pa.array(found[first].view(np.int64)),
                 pa.array(sizes[owner[first]].astype(np.int32))], ["cid", "shingle", "n"],
            )

    return contents.select("cid", "content").mapInArrow(run, "cid binary, shingle long, n int")


def first_count(n, threshold: float):
    """How many shingles of a set of ``n`` come first."""
    ceil = F.ceil if isinstance(n, Column) else np.ceil
    return n - ceil(n * threshold - SLACK) + 1


def similar_candidates(first: DataFrame, threshold: float) -> DataFrame:
    """``c1`` and ``c2`` of all pairs of contents that may be at least ``threshold`` similar."""
    holders = F.count("*").over(Window.partitionBy("shingle"))
    first = store_step(first.withColumn("holders", holders).where("holders > 1").drop("holders"))
    a, b = first.alias("a"), first.alias("b")
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.cid") < F.col("b.cid"))
                 & (F.least("a.n", "b.n") >= threshold * F.greatest("a.n", "b.n") - SLACK))
    pairs = met.groupBy(
        F.col("a.cid").alias("c1"), F.col("b.cid").alias("c2"), F.col("a.n").alias("n1"), F.col("b.n").alias("n2")
    ).agg(F.count("*").alias("met"))
    # Shingles that two sets share without meeting come later in the order than all first ones of one set.
    most = F.greatest("n1", "n2")
    shared = F.col("met") + most - first_count(most, threshold)
    return pairs.where(shared >= threshold / (1 + threshold) * (F.col("n1") + F.col("n2")) - SLACK).select("c1", "c2")


def near_duplicates(tree: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of scripts with different contents and shingle Jaccard at least ``threshold``."""
    files = tree.where(is_sql("path") & F.col("content").isNotNull()).select(
        "repo_id", "path", "content", F.unhex(F.substring(sha256_hex("content"), 1, 32)).alias("cid")
    )
    scripts = files.groupBy("repo_id", "path").agg(F.min("cid").alias("cid"))
    contents = files.select("cid", "content").dropDuplicates(["cid"])
    # Any order of the shingles gives the same pairs, so copies may count as well.
    first = first_shingles(contents, count_shingles(files), threshold)
    candidates = store_step(similar_candidates(first, threshold))
    compared = candidates.select(F.explode(F.array("c1", "c2")).alias("cid")).distinct()
    sets = (
        files.join(compared, "cid", "left_semi").dropDuplicates(["cid"])
        .select("cid", words_of(F.col("content")).alias("words"))
        .select("cid", F.transform(shingles(F.col("words")), lambda s: F.xxhash64(s)).alias("sh"))
    )
    shared = F.size(F.array_intersect("s1", "s2"))
    scored = (
        candidates.join(sets.select(F.col("cid").alias("c1"), F.col("sh").alias("s1")), "c1")
        .join(sets.select(F.col("cid").alias("c2"), F.col("sh").alias("s2")), "c2")
        .select("c1", "c2", (shared / (F.size("s1") + F.size("s2") - shared)).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    pairs = (
        scored.join(scripts.select(F.col("cid").alias("c1"), F.col("repo_id").alias("r1"), F.col("path").alias("p1")), "c1")
        .join(scripts.select(F.col("cid").alias("c2"), F.col("repo_id").alias("r2"), F.col("path").alias("p2")), "c2")
    )
    first = (F.col("r1") < F.col("r2")) | ((F.col("r1") == F.col("r2")) & (F.col("p1") < F.col("p2")))
    return pairs.select(
        F.when(first, F.col("r1")).otherwise(F.col("r2")).alias("repo_id_a"),
        F.when(first, F.col("p1")).otherwise(F.col("p2")).alias("path_a"),
        F.when(first, F.col("r2")).otherwise(F.col("r1")).alias("repo_id_b"),
        F.when(first, F.col("p2")).otherwise(F.col("p1")).alias("path_b"),
        F.col("similarity").cast("double"),
    )
