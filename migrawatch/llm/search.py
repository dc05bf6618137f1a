"""Ranked lexical search of all documents for a set of items.

An item is a set of terms, a document a vector with one impact per term, and a
score is the sum of the impacts of the item's terms. Items and documents both
form a hierarchy whose nodes hold the largest value of each coordinate below
them. The product of two nodes is then at least as high as any score between
their members, so a pair of nodes that stays below the weakest result kept for
the items under it is left out as a whole, without a loss.

Documents are searched in rounds, each ``GROWTH`` times as large as all before
it, and every round starts from the weakest scores of the one before. Tasks
therefore return few rows that a later comparison drops.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from migrawatch.llm import arrays
from migrawatch.session import store_step

RESULTS = 50
FAN = 8
GROWTH = 64
FIRST_ROUND = 4_000
CHUNK_TERMS = 1_000_000
BLOCK_TERMS = 1_000_000

# Terms are runs of digits, ASCII letters and bytes of longer characters.
SEPARATORS = arrays.byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def text_terms(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every term with A-Z lower-cased, and where each text's terms begin."""
    words = arrays.find_words(texts, SEPARATORS)
    return arrays.word_hashes(texts, words, arrays.LOWER), words.first


@dataclass(frozen=True)
class Vectors:
    """Sparse rows: row ``i`` has ``values`` at the coordinates ``at`` in ``first[i]:first[i + 1]``."""

    first: np.ndarray
    at: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def take(self, rows: np.ndarray) -> Vectors:
        places, first = ranges(self.first, rows)
        return Vectors(first, self.at[places], self.values[places])


def ranges(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of the given rows one after another, and where each row begins among them."""
    sizes = first[rows + 1] - first[rows]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    return np.arange(begins[-1]) + np.repeat(first[rows] - begins[:-1], sizes), begins


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def similar_order(vectors: Vectors) -> np.ndarray:
    """Rows in an order that puts similar ones together.

    The rows are halved again and again at the median of a random projection.
    """
    owner = np.zeros(len(vectors), np.int64)
    order = np.arange(len(vectors))
    for depth in range(max(0, math.ceil(math.log2(max(1, len(vectors)) / FAN)))):
        bits = arrays.mix(vectors.at.astype(np.uint64) + np.uint64((depth + 1) << 40)) & np.uint64(1)
        along = sums(np.where(bits == 1, vectors.values, -vectors.values), vectors.first)
        order = np.lexsort((along, owner))
        owner[order] = np.arange(len(order)) * (2 << depth) // len(order)
    return order


class Hierarchy:
    """``levels[0]`` holds the rows in ``order``; each node above covers ``FAN`` nodes."""

    def __init__(self, vectors: Vectors):
        self.order = similar_order(vectors)
        self.levels = [vectors.take(self.order)]
        while len(self.levels[-1]) > 1:
            self.levels.append(self.cover(self.levels[-1]))

    @staticmethod
    def cover(below: Vectors) -> Vectors:
        """The largest value of every coordinate among each ``FAN`` consecutive rows."""
        keys = (below.owner() // FAN << 32) + below.at
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        opens = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        values = np.maximum.reduceat(below.values[order], opens) if len(opens) else below.values
        nodes = -(-len(below) // FAN)
        first = np.searchsorted(keys[opens] >> 32, np.arange(nodes + 1))
        return Vectors(first, keys[opens] & 0xFFFFFFFF, values)

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        below = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
        return below[below < len(self.levels[level - 1])]


class Search:
    """Keeps the best documents of each item while chunks of documents pass by."""

    def __init__(self, items: Hierarchy, terms: int, weakest: np.ndarray, results: int):
        self.items, self.results = items, results
        self.wide = np.zeros(terms, np.int64)
        self.kept = np.empty((3, 0), np.int64)
        self.new: list[np.ndarray] = []
        self.waiting = 0
        self.pairs = 0
        self.start = weakest[items.order]
        self.set_weakest(self.start)

    def set_weakest(self, weakest: np.ndarray) -> None:
        """The least score that can still matter, for every node of the items."""
        self.weakest = [np.maximum(weakest, 1)]
        for level in self.items.levels[1:]:
            self.weakest.append(np.minimum.reduceat(self.weakest[-1], np.arange(len(level)) * FAN))

    def add(self, ids: np.ndarray, documents: Vectors) -> None:
        """Compare all items with these documents."""
        if not len(documents) or not len(self.items.levels[0]):
            return
        tree = Hierarchy(documents)
        ids = ids[tree.order]
        top = len(self.items.levels) - 1
        stack = [(len(tree.levels) - 1, 0, top, np.zeros(1, np.int64))]
        while stack:
            level, node, item_level, nodes = stack.pop()
            low, high = tree.levels[level].first[node : node + 2]
            at = tree.levels[level].at[low:high]
            self.wide[at] = tree.levels[level].values[low:high]
            members = self.items.levels[item_level]
            if len(nodes) == len(members):
                bounds = sums(self.wide[members.at], members.first)
            else:
                places, first = ranges(members.first, nodes)
                bounds = sums(self.wide[members.at[places]], first)
            self.wide[at] = 0
            self.pairs += len(nodes)
            alive = bounds >= self.weakest[item_level][nodes]
            nodes = nodes[alive]
            if not len(nodes):
                continue
            if level == item_level == 0:
                self.keep(nodes, bounds[alive], ids[node])
                continue
            if item_level:
                nodes = self.items.children(item_level, nodes)
            below = range(node * FAN, min(node * FAN + FAN, len(tree.levels[level - 1]))) if level else [node]
            stack += [(max(0, level - 1), child, max(0, item_level - 1), nodes) for child in below]

    def keep(self, items: np.ndarray, scores: np.ndarray, doc_id: int) -> None:
        self.new.append(np.stack([items, scores, np.full(len(items), doc_id)]))
        self.waiting += len(items)
        if self.waiting > 2 * self.results * len(self.start):
            self.settle()

    def settle(self) -> None:
        """Drop what is no longer among the best of its item and raise the weakest scores."""
        rows = np.concatenate([self.kept, *self.new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], np.arange(len(self.start) + 1))
        self.kept = rows[:, np.arange(rows.shape[1]) - first[rows[0]] < self.results]
        self.new, self.waiting = [], 0
        weakest = self.start.copy()
        full = np.flatnonzero(np.diff(first) >= self.results)
        weakest[full] = np.maximum(weakest[full], rows[1, first[full] + self.results - 1])
        self.set_weakest(weakest)

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, document ids and scores of all results kept."""
        self.settle()
        return self.items.order[self.kept[0]], self.kept[2], self.kept[1]


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and its distinct ``terms``; rows with the same id count as one item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.pieces(batches):
            hashes, first = text_terms(texts)
            found = pa.ListArray.from_arrays(first.astype(np.int32), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("item_id"), found], ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.select("item_id", F.col("text").cast("string")).mapInArrow(run, f"item_id {kind}, terms array<long>")
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def matching_terms(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``doc_id``, ``n`` (all terms) and the known terms of each document with their counts.

    ``at`` are places in the sorted ``vocabulary``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for rows, texts in arrays.pieces(batches):
            hashes, first = text_terms(texts)
            at, hit = arrays.find_sorted(known, hashes)
            owner = np.repeat(np.arange(len(texts)), np.diff(first))[hit]
            keys, counts = np.unique((owner << 32) + at[hit], return_counts=True)
            cuts = np.searchsorted(keys >> 32, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(cuts, pa.array((keys & 0xFFFFFFFF).astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int32))),
                ],
                ["doc_id", "n", "at", "tf"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n long, at array<int>, tf array<int>"
    )


def search_block(docs: DataFrame, block: list[Row], results: int, first_round: int) -> DataFrame:
    """``item`` (place in ``block``), ``rank``, ``doc_id`` and ``score`` for a bounded block of items."""
    spark = docs.sparkSession
    flat = np.array([term for row in block for term in row["terms"]], np.int64).view(np.uint64)
    terms, at = np.unique(flat, return_inverse=True)
    first = np.concatenate([[0], np.cumsum([len(row["terms"]) for row in block])]).astype(np.int64)
    index = store_step(matching_terms(docs, spark.sparkContext.broadcast(terms)))

    size = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = size["docs"], size["terms"] or 1
    frequency = np.zeros(len(terms), np.int64)
    for row in index.select(F.explode("at").alias("at")).groupBy("at").count().collect():
        frequency[row["at"]] = row["count"]
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64
    )
    tree = Hierarchy(Vectors(first, at.astype(np.int64), weights[at]))
    # The order used the weights; from here on a term of an item counts once.
    tree = spark.sparkContext.broadcast((tree, weights))

    def search(weakest: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items, weight = tree.value
            found = Search(items, len(weight), weakest, results)
            for ids, n, vectors in chunks(batches):
                length = 50 + 50 * n * n_docs // n_terms
                impact = 1_000_000_000 * vectors.values // (1000 * vectors.values + 20 * length[vectors.owner()])
                found.add(ids, replace(vectors, values=weight[vectors.at] * impact))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.best()], ["item", "doc_id", "score"])

        return run

    last = max(0, int(math.log(max(1, n_docs / first_round), GROWTH)))
    chance = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    rounds = index.where(F.col("doc_id").isNotNull() & (F.size("at") > 0)).withColumn(
        "turn", F.least(F.lit(last), F.floor(-F.log(chance) / math.log(GROWTH)))
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = None
    weakest = np.zeros(len(block), np.int64)
    for turn in range(last, -1, -1):
        found = rounds.where(F.col("turn") == turn).drop("turn").mapInArrow(
            search(weakest), "item long, doc_id long, score long"
        )
        found = found if best is None else found.unionByName(best.drop("rank"))
        best = store_step(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results))
        weakest = np.zeros(len(block), np.int64)
        for row in best.where(F.col("rank") == results).collect() if turn else []:
            weakest[row["item"]] = row["score"]
    return best


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, Vectors]]:
    """Ids, lengths and term counts of documents with about ``CHUNK_TERMS`` entries at a time."""

    def join(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, Vectors]:
        table = pa.Table.from_batches(parts).combine_chunks()
        column = lambda name: table.column(name).combine_chunks()
        at, tf = column("at"), column("tf")
        first = np.concatenate([[0], np.cumsum(at.value_lengths().to_numpy())])
        return (
            column("doc_id").to_numpy(),
            column("n").to_numpy(),
            Vectors(first, at.flatten().to_numpy().astype(np.int64), tf.flatten().to_numpy().astype(np.int64)),
        )

    parts, size = [], 0
    for batch in batches:
        if batch.num_rows:
            parts.append(batch)
            size += len(batch.column("at").flatten())
        if size >= CHUNK_TERMS:
            yield join(parts)
            parts, size = [], 0
    if parts:
        yield join(parts)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    results: int = RESULTS,
    block_terms: int = BLOCK_TERMS,
    first_round: int = FIRST_ROUND,
) -> DataFrame:
    """The ``results`` best documents of every item, or all with a score above 0 if fewer.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores are
    ranked by ascending ``doc_id``. Items are searched in blocks of about
    ``block_terms`` terms, each against all documents.

    Null and empty texts hold no terms. Item rows with the same id, also null,
    count as one item with the terms of all of them. A repeated document row is
    ranked once per row. Documents without an id count in the statistics but are
    not ranked. Empty tables give an empty result, other columns are ignored.
    """
    spark = docs.sparkSession
    known = store_step(item_terms(items))
    size = known.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = size // block_terms + 1
    kind = items.schema["item_id"].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for number in range(blocks):
        mine = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number)
        block = mine.where(F.size("terms") > 0).orderBy("item_id").collect()
        if not block:
            continue
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"item long, item_id {kind}")
        found = search_block(docs, block, results, first_round).join(names, "item")
        ranked = ranked.unionByName(found.select("item_id", "rank", "doc_id", "score"))
    return ranked
