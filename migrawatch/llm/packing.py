"""Pack tokenised documents into training sequences of a fixed capacity.

Only the number of pieces of each length matters for the choice of sequences.
That histogram has at most ``capacity`` entries however large the corpus is, so
the packing is planned on it and the plan, whose size also depends on
``capacity`` alone, tells every piece its place by its rank among the pieces of
its length.

The plan first shrinks the instance by dominance in the manner of Martello and
Toth: a set of pieces is fixed when no other way to fill a sequence around its
largest piece could be better. What remains is packed best-fit, longest first.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from migrawatch.llm import arrays, tokens
from migrawatch.session import cut_lineage as keep

CAPACITY = 2048
END_OF_DOCUMENT = 0
RANK_GROUP = 50_000


def tokenised_pieces(docs: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32``.

    A document is its token ids followed by the end mark. One that exceeds the
    capacity is cut so that all pieces but the first are full.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.byte_encoder(folder, specials=True)
        for rows, texts in arrays.pieces(batches):
            cut = []
            for row, text in enumerate(texts.raw()):
                ids = np.append(encode(text.decode("utf-8", "replace")), END_OF_DOCUMENT).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    cut.append((row, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    piece, start, end = piece + 1, end, end + capacity
            row, piece, start, length, crc = np.array(cut, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class Run(NamedTuple):
    """Pieces of one length with ranks from ``rank`` on: ``each`` per sequence, from ``sequence`` on."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


class _Planner:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: count for length, count in counts.items() if count}
        self.next_rank = dict.fromkeys(self.left, 0)
        self.runs: list[Run] = []
        self.sequences = 0

    def place(self, length: int, sequences: int, first: int, each: int, offset: int) -> None:
        self.runs.append(Run(length, self.next_rank[length], first, each, offset))
        self.next_rank[length] += sequences * each
        self.left[length] -= sequences * each
        if not self.left[length]:
            del self.left[length]

    def fix(self, lengths: tuple[int, ...]) -> None:
        """Close as many sequences with exactly these lengths as there are pieces for."""
        each = {x: lengths.count(x) for x in lengths}
        sequences = min(self.left[x] // n for x, n in each.items())
        offset = 0
        for length, n in each.items():
            self.place(length, sequences, self.sequences, n, offset)
            offset += n * length
        self.sequences += sequences

    def reduce(self) -> None:
        for length in sorted(self.left, reverse=True):
            while found := self.dominant(length):
                self.fix(found)

    def dominant(self, length: int) -> tuple[int, ...] | None:
        """A set that contains ``length`` and that no other such set can beat.

        Filling a sequence exactly with one more piece replaces any other
        filling. So does the largest fitting piece if no two others that fit
        together weigh more than it. If nothing fits, the piece stays alone.
        """
        if length not in self.left:
            return None
        room = self.capacity - length
        others = {x: n - (x == length) for x, n in self.left.items() if x <= room and n > (x == length)}
        if not others:
            return (length,)
        best = max(others)
        if best == room:
            return (length, best)
        smallest = []
        for x in sorted(others):
            smallest += [x] * min(3, others[x])
            if len(smallest) >= 3:
                break
        if sum(smallest[:2]) > room or len(smallest) < 2:
            return (length, best)
        if len(smallest) > 2 and sum(smallest[:3]) <= room:
            return None
        sizes = sorted(others)
        heaviest, high = 0, len(sizes) - 1
        for low, x in enumerate(sizes):
            while high >= low and (x + sizes[high] > room or high == low and others[x] < 2):
                high -= 1
            if high < low:
                break
            heaviest = max(heaviest, x + sizes[high])
        return (length, best) if best >= heaviest else None

    def best_fit(self) -> None:
        """Longest first, each piece goes where the least room that suffices is left."""
        groups: dict[int, list[tuple[int, int]]] = {}
        rooms: list[int] = []

        def leave(room: int, first: int, sequences: int) -> None:
            if room and sequences:
                if room not in groups:
                    groups[room] = []
                    bisect.insort(rooms, room)
                groups[room].append((first, sequences))

        for length in sorted(self.left, reverse=True):
            while count := self.left.get(length, 0):
                at = bisect.bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    first, sequences = groups[room].pop()
                    if not groups[room]:
                        del groups[room], rooms[at]
                else:
                    room, first = self.capacity, self.sequences
                    sequences = -(-count // (room // length))
                    self.sequences += sequences
                each = room // length
                full = min(sequences, count // each)
                if full:
                    self.place(length, full, first, each, self.capacity - room)
                    leave(room - each * length, first, full)
                count -= full * each
                if full < sequences and count:
                    self.place(length, 1, first + full, count, self.capacity - room)
                    leave(room - count * length, first + full, 1)
                    full += 1
                leave(room, first + full, sequences - full)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[Run], int]:
    """Where the pieces of each length go, and the number of sequences used.

    ``counts`` maps a length from 1 to ``capacity`` to its number of pieces.
    """
    planner = _Planner(counts, capacity)
    planner.reduce()
    planner.best_fit()
    return planner.runs, planner.sequences


def with_ranks(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 in a column ``rank``.

    Pieces are dealt to groups of about ``RANK_GROUP`` by a hash, so a length
    that a third of all pieces share is numbered by many tasks.
    """
    groups = max(1, pieces.count() // RANK_GROUP)
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = dealt.groupBy("length", "dealt").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "dealt", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "dealt").orderBy("doc_id", "piece", "ids_crc32")
    return (
        dealt.withColumn("rank", F.row_number().over(within) - 1)
        .join(sizes, ["length", "dealt"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("dealt", "before")
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``, its
    place in the sequence without gaps. A null or empty text is one piece that
    holds only the end mark. Repeated rows are packed once each, an empty table
    gives an empty result, other columns are ignored.

    ``tokenizer_dir`` holds the files of ``byte_bpe_50k`` on every worker and
    defaults to the environment variable ``TOKENIZER_DIR``.
    """
    pieces = keep(tokenised_pieces(docs, tokens.tokenizer_folder(tokenizer_dir), capacity))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs, _ = plan_sequences(counts, capacity)
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    # A run is found by its length and first rank, joined into one sorted key.
    keys = (table[:, 0] << 44) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = table[np.searchsorted(keys, (length << 44) + rank, side="right") - 1]
        nth = rank - run[:, 1]
        return pd.DataFrame({
            "sequence_id": run[:, 2] + nth // run[:, 3],
            "offset": run[:, 4] + nth % run[:, 3] * length,
        })

    return with_ranks(pieces).withColumn("place", place("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"
    )
