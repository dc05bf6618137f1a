"""Labelled rows for fitting classifiers, all or a bounded number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000
# Bits of a stored bitmap, bits for each id in a filter, and the most bitmaps in one (32 MiB).
BITMAP_BITS = 32_768
ID_BITS = 16
MOST_BITMAPS = 8_192


def fold(doc_id: str | Column, folds: int) -> Column:
    """A number from 0 to ``folds - 1`` that depends on the decimal text of the id alone."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def highest_hash(limit: int, rows: int) -> int:
    """The 64-bit hash up to which about ``limit`` of ``rows`` rows lie, or the highest if there are fewer."""
    return min((1 << 63) - 1, limit * (1 << 64) // max(1, rows) - (1 << 63))


def with_likely_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All of ``rows`` whose ``doc_id`` is among ``ids``, and few others.

    Every task gets one bit for each hash that an id may have. The size of these
    bits is bounded; with more ids than they are meant for, more other rows stay.
    """
    bitmaps = min(MOST_BITMAPS, ids.count() * ID_BITS // BITMAP_BITS + 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bitmaps * BITMAP_BITS))
    bitmap, bit = F.floor(place / BITMAP_BITS).alias("bitmap"), place % BITMAP_BITS
    filters = ids.groupBy(bitmap).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("bitmap", bitmap).join(F.broadcast(filters), "bitmap")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns)


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int | None = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` for about ``limit`` labelled documents, or all if fewer.

    ``labels`` has the columns ``doc_id`` and ``label``; rows with a null are
    left out. Which rows are taken depends on a hash of their id. Their number
    is bounded, so they are sent to every task rather than shuffling texts.
    Without a ``limit`` all labelled documents are returned. Their labels may be
    too many for one task, so texts are shuffled, but hardly any without a label.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int")).dropna()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    if limit is None:
        texts = with_likely_ids(texts, known)
    else:
        known = known.where(F.xxhash64("doc_id") <= highest_hash(limit, known.count()))
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    return texts.join(known.hint("shuffle_hash") if limit is None else F.broadcast(known), "doc_id")
