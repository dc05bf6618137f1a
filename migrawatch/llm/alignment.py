"""Align the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
the two are linked, and the tokens since the last such place form a group. How
often two ids are linked over the whole corpus tells which id of one vocabulary
stands for which of the other.

Copies of a text are aligned once: texts are grouped by their full content, the
links of each distinct text weigh as often as the text occurs, and the measures
go back to all documents that hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrawatch.llm import arrays, tokens
from migrawatch.session import store_step

# The ids of piece_bpe_32k take 15 bits and those of byte_bpe_50k 16, so a pair fits into an int.
SECOND_BITS = 15
# At most this many id pairs can each hold one part in FREQUENT of all links.
FREQUENT = 2_000_000
# At most this many texts can each hold one part in COPIED of all documents.
COPIED = 1_000

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = pa.schema(
    [("text_key", pa.binary()), ("copies", pa.int64())]
    + [(name, pa.int64()) for name in MEASURES]
    + [("groups", pa.string()), ("pairs", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))]
)


class Aligner:
    """Aligns one text at a time; holds what both vocabularies need."""

    def __init__(self, folder: str):
        self.encode_a = tokens.byte_encoder(folder, specials=False)
        ranks = tokens.byte_ranks(folder)
        self.size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_a[list(ranks.values())] = [len(token) for token in ranks]
        self.encode_b = tokens.piece_encoder(folder)
        self.bytes_b = tokens.piece_bytes(folder)
        self.size_b = np.array([len(token) for token in self.bytes_b])
        # Each id in decimal with the sign that may follow it.
        inner = [f"{i}," for i in range(max(len(self.size_a), len(self.size_b)))]
        self.written = inner + [x[:-1] + "|" for x in inner] + [x[:-1] + ";" for x in inner]
        self.step = len(inner)

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of both sides and the positions of their linked tokens, or None without tokens."""
        if not text:
            return None
        whole = " " + text
        a, b = self.encode_a(whole).astype(np.int64), self.encode_b.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, b)) != whole.encode():
            return None
        b = np.array(b, np.int64)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        at = np.searchsorted(ends_b, ends_a)
        linked = np.flatnonzero(ends_b[at] == ends_a)
        return a, b, linked, at[linked]

    def write_groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """All groups in order as ``a1,a2|b1;a3|b2,b3``."""
        mark_a, mark_b = a.copy(), b.copy()
        mark_a[last_a] += self.step
        mark_b[last_b] += 2 * self.step
        # A token of either side comes after all tokens of earlier groups, and b after a.
        group_a = np.searchsorted(last_a, np.arange(len(a)))
        group_b = np.searchsorted(last_b, np.arange(len(b)))
        before_a = np.concatenate([[0], last_b + 1])
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_a[group_a]] = mark_a
        order[np.arange(len(b)) + last_a[group_b] + 1] = mark_b
        return "".join(map(self.written.__getitem__, order.tolist()))[:-1]


def align_texts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per distinct text with its groups and its linked id pairs.

    Columns: ``text_key`` (SHA-256 of the text), ``copies`` (documents that hold
    it), ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, the distinct
    ``pairs`` as ``a * 2**15 + b`` and the ``times`` each occurs in the text. Null
    counts as empty. Texts without tokens have zeros, empty lists and no groups.
    """
    folder = tokens.tokenizer_folder(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(folder)
        for rows, texts in arrays.pieces(batches):
            found = []
            for raw, copies in zip(texts.raw(), rows.column("copies").to_pylist()):
                key = hashlib.sha256(raw).digest()
                aligned = aligner.align(raw.decode())
                if aligned is None:
                    found.append((key, copies, 0, 0, 0, 0, None, [], []))
                    continue
                a, b, last_a, last_b = aligned
                pairs, times = np.unique((a[last_a] << SECOND_BITS) + b[last_b], return_counts=True)
                found.append((
                    key, copies, len(a), len(b), len(last_a), len(last_a),
                    aligner.write_groups(*aligned), pairs.astype(np.int32), times.astype(np.int32),
                ))
            columns = [pa.array(column, field.type) for column, field in zip(zip(*found), _ALIGNED)]
            yield pa.RecordBatch.from_arrays(columns, schema=_ALIGNED)

    texts = docs.groupBy(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.agg(F.count("*").alias("copies")).mapInArrow(
        run,
        "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
        "groups string, pairs array<int>, times array<int>",
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each id pair: ``pair, total, is_best``.

    ``is_best`` marks the pairs with the highest total of their second id.
    """
    links = aligned.select("copies", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    totals = links.groupBy(F.col("link.pairs").alias("pair")).agg(
        F.sum(F.col("link.times") * F.col("copies")).alias("total")
    )
    second = F.col("pair").bitwiseAND((1 << SECOND_BITS) - 1).alias("second")
    best = totals.groupBy(second).agg(F.max("total").alias("highest"))
    return (
        totals.withColumn("second", second)
        .join(best, "second")
        .select("pair", "total", (F.col("total") == F.col("highest")).alias("is_best"))
    )


def link_measures(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``n_best`` and ``count_sum`` of each text that has links, by ``text_no``.

    Pairs with at least one part in ``frequent`` of all links are at most
    ``frequent`` many, so they are sent to every task. Links of rarer pairs, few
    in number, are shuffled to their totals.
    """
    totals = store_step(pair_counts(aligned))
    links = totals.agg(F.sum("total")).first()[0] or 0
    often = F.col("total") * frequent >= links
    common = F.broadcast(totals.where(often))
    single = aligned.select("text_no", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "text_no", F.col("link.pairs").alias("pair"), F.col("link.times").cast("long").alias("times")
    )
    counted = single.join(common, "pair").unionByName(
        single.join(common, "pair", "left_anti").join(totals.where(~often), "pair")
    )
    return counted.groupBy("text_no").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("total")).alias("count_sum"),
    )


def align_documents(
    docs: DataFrame, folder: str | None = None, groups: Column | None = None, frequent: int = FREQUENT
) -> DataFrame:
    """Measures of how the tokens of two tokenizers meet in each document.

    Returns one row per row of ``docs`` with ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is
    the most frequent one of its second id in the corpus, ties included),
    ``count_sum`` (corpus-wide link counts summed over the links) and ``groups``,
    the ids of each group as ``a1,a2|b1;a3|b2,b3``. Groups take more room than the
    text. Who needs only a digest or a part of them passes an expression over the
    column ``groups``, which is then stored in their place.

    Null and empty texts, and texts that a tokenizer does not keep byte for byte,
    have zeros and null ``groups``. Repeated rows and rows without an id stay, an
    empty table gives an empty result, other columns are ignored. ``folder``
    holds the tokenizer files on every worker.
    """
    aligned = align_texts(docs, folder).withColumn("text_no", F.monotonically_increasing_id())
    aligned = store_step(aligned.withColumn("groups", F.col("groups") if groups is None else groups))
    measured = aligned.drop("pairs", "times").join(link_measures(aligned, frequent), "text_no", "left")
    measured = measured.fillna(0, ["n_best", "count_sum"]).drop("text_no")

    keyed = docs.select(
        F.col("doc_id").cast("long"),
        F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)).alias("text_key"),
    )
    # A text that a large share of all documents holds would meet them in one task.
    rows = aligned.agg(F.sum("copies")).first()[0] or 0
    copied = F.col("copies") * COPIED >= rows
    widespread = F.broadcast(measured.where(copied))
    joined = keyed.join(widespread, "text_key").unionByName(
        keyed.join(F.broadcast(aligned.where(copied).select("text_key")), "text_key", "left_anti").join(
            measured.where(~copied), "text_key"
        )
    )
    return joined.select("doc_id", *MEASURES, "n_best", "count_sum", "groups")
