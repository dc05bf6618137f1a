"""Drop lines that many documents share, with counts that can be taken back.

The exact state is a table of line keys with the number of documents that hold
each one. Adding documents raises counts, deleting documents lowers them, so the
state after a deletion equals the state as if those documents had never come.

In front of it stand cuckoo filters, one for each shard of the key space, with
the keys that are common enough to drop. Most lines of a corpus are not common:
the filters, which every task holds, sort them out before anything is shuffled.
What a filter accepts is checked against the exact counts. A shard has a fixed
size; if its keys no longer fit, it accepts everything and the exact counts do
all the work for that shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrawatch.llm import arrays
from migrawatch.llm.cuckoo import CuckooFilter
from migrawatch.session import cut_lineage as keep

MIN_DOCUMENTS = 10
SHARDS = 64
SHARD_KEYS = 60_000


def line_keys(text: bytes) -> list[bytes | None]:
    """A 16-byte key for each line: without white space at its ends, A-Z lower-cased; none if blank."""
    lines = [line.strip() for line in text.lower().split(b"\n")]
    return [blake2b(line, digest_size=16).digest() if line else None for line in lines]


def count_lines(docs: DataFrame) -> DataFrame:
    """``key`` and ``n_docs``: in how many documents each line occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in arrays.pieces(batches):
            keys = [key for text in texts.raw() for key in set(line_keys(text)) if key]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary())], ["key"])

    keys = docs.select(F.col("text").cast("string")).mapInArrow(run, "key binary")
    return keys.groupBy("key").agg(F.count("*").alias("n_docs"))


def add_documents(counts: DataFrame, docs: DataFrame) -> DataFrame:
    """The counts after ``docs`` have joined the corpus."""
    return _sum(counts.select("key", "n_docs").union(count_lines(docs)))


def delete_documents(counts: DataFrame, docs: DataFrame) -> DataFrame:
    """The counts after ``docs``, which were added before, have left the corpus."""
    return _sum(counts.select("key", "n_docs").union(count_lines(docs).select("key", -F.col("n_docs"))))


def _sum(parts: DataFrame) -> DataFrame:
    return parts.groupBy("key").agg(F.sum("n_docs").alias("n_docs")).where("n_docs > 0")


def _halves(keys) -> tuple[np.ndarray, np.ndarray]:
    """Shard number and in-shard hash of 16-byte keys."""
    pairs = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
    return (pairs[:, 0] % np.uint64(SHARDS)).astype(np.int64), pairs[:, 1]


def shard_of(key: str) -> Column:
    """The shard number that :func:`_halves` gives; it depends on the first byte alone."""
    return (F.conv(F.hex(F.substring(key, 1, 1)), 16, 10).cast("int") % SHARDS).alias("shard")


def build_filters(counts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``shard`` and ``marks``, a cuckoo filter of its common keys; null marks accept everything."""
    common = counts.where(F.col("n_docs") >= min_documents).select("key", shard_of("key"))
    sizes = common.groupBy("shard").agg(F.count("*").alias("size"))
    fitting = common.join(sizes.where(F.col("size") <= SHARD_KEYS), "shard", "left_semi")

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        shard = CuckooFilter()
        fits = shard.insert(_halves(frame.key)[1])
        return pd.DataFrame({"shard": frame.shard[:1], "marks": [shard.to_bytes() if fits else None]})

    built = fitting.groupBy("shard").applyInPandas(build, "shard int, marks binary")
    full = sizes.where(F.col("size") > SHARD_KEYS).select("shard", F.lit(None).cast("binary").alias("marks"))
    return built.union(full)


def update_filters(
    filters: DataFrame, before: DataFrame, after: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """The filters after the counts went from ``before`` to ``after``.

    Only keys that became common or ceased to be are inserted or deleted.
    """
    common = lambda counts: counts.where(F.col("n_docs") >= min_documents).select("key")
    came = common(after).join(common(before), "key", "left_anti").select("key", F.lit(True).alias("came"))
    went = common(before).join(common(after), "key", "left_anti").select("key", F.lit(False).alias("came"))
    changes = came.union(went).withColumn("shard", shard_of("key"))
    sizes = changes.groupBy("shard").agg(F.count("*").alias("size")).where(F.col("size") > 2 * SHARD_KEYS)
    overfull = sizes.select("shard")
    changes = changes.join(overfull, "shard", "left_anti")
    steady = filters.join(overfull, "shard", "left_anti")

    def change(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        shard = int((old if len(old) else new).shard.iloc[0])
        marks = old.marks.iloc[0] if len(old) else CuckooFilter().to_bytes()
        if marks is not None and len(new):
            table = CuckooFilter(table=marks)
            if (~new.came).any():
                table.delete(_halves(new.key[~new.came])[1])
            fits = not new.came.any() or table.insert(_halves(new.key[new.came])[1])
            marks = table.to_bytes() if fits else None
        return pd.DataFrame({"shard": [shard], "marks": [marks]})

    changed = steady.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(
        change, "shard int, marks binary"
    )
    return changed.union(overfull.select("shard", F.lit(None).cast("binary")))


def drop_lines(
    docs: DataFrame, counts: DataFrame, filters: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold.

    Keeps all columns, with the remaining lines in ``text``, and adds
    ``n_lines`` (before dropping) and ``n_dropped``; columns of these names are
    replaced. A null text is one empty line and becomes the empty text. Blank
    lines always stay.
    """
    # At most SHARDS filters of a fixed size.
    shards = {row["shard"]: row["marks"] for row in filters.collect()}
    held = docs.sparkSession.sparkContext.broadcast(shards)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {n: marks and CuckooFilter(table=marks) for n, marks in held.value.items()}
        for rows, texts in arrays.pieces(batches):
            found = [(row, key) for row, text in enumerate(texts.raw()) for key in set(line_keys(text)) if key]
            if not found:
                continue
            row, key = zip(*found)
            shard, code = _halves(key)
            maybe = np.zeros(len(key), bool)
            for n in np.unique(shard).tolist():
                if n in tables:
                    own = shard == n
                    maybe[own] = tables[n].contains(code[own]) if tables[n] else True
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(np.array(row)[maybe])),
                 pa.array(key, pa.binary()).filter(pa.array(maybe))],
                ["doc_id", "key"],
            )

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def without(text: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, total, gone = [], [], []
        for raw, keys in zip(arrays.texts_of(text).raw(), dropped):
            lines = raw.split(b"\n")
            total.append(len(lines))
            if keys.is_valid:
                keys = set(keys.as_py())
                lines = [line for line, key in zip(lines, line_keys(raw)) if key not in keys]
            kept.append(b"\n".join(lines))
            gone.append(total[-1] - len(lines))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
            ["text", "n_lines", "n_dropped"],
        )

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        suspects, "doc_id long, key binary"
    )
    common = counts.where(F.col("n_docs") >= min_documents).select("key")
    dropped = found.join(common, "key", "left_semi").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    dropped = dropped.select(F.col("doc_id").alias("owner"), "keys")
    joined = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["owner"]), "left")
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rest = without(docs["text"].cast("string"), dropped["keys"]).alias("_left")
    return joined.select(*[docs[c] for c in names if c != "text"], rest).select(
        *["_left.text" if c == "text" else F.col(f"`{c}`") for c in names], "_left.n_lines", "_left.n_dropped"
    )


def deduplicate_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Count the lines of ``docs`` from scratch and drop the common ones; see :func:`drop_lines`."""
    counts = keep(count_lines(docs))
    return drop_lines(docs, counts, build_filters(counts, min_documents), min_documents)
