"""Remove passages that an earlier document already holds.

A window is ``WINDOW_WORDS`` consecutive words. Its minimiser is the smallest
hash among the short word runs inside it. Equal windows have equal minimisers,
and neighbouring windows mostly share theirs, so they travel together as one
packed string to the bucket of that minimiser. There all windows are sorted and
each one's first document is found exactly.

Minimisers that only one document has cannot hide a repeat; only the others'
strings are ever shuffled. A minimiser with more than ``BUCKET_ROWS`` strings,
such as one from a notice that most documents carry, would overfill its bucket.
Its windows are compared one by one instead, as digests in an ordinary
aggregation that any number of tasks can share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawatch.llm import arrays
from migrawatch.session import cut_lineage as keep

WINDOW_WORDS = 50
MINIMISER_WORDS = 6
BUCKET_ROWS = 10_000


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def super_windows(
    texts: arrays.Texts, size: int
) -> tuple[arrays.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one minimiser.

    Returns the words, their hashes, and for each run its first window (the
    position of its first word), the window after its last, and the minimiser.
    """
    words = arrays.find_words(texts)
    hashes = arrays.word_hashes(texts, words)
    inside = arrays.within_text(words, size)
    if not inside.any():
        none = np.empty(0, np.int64)
        return words, hashes, none, none, none.view(np.uint64)
    part = min(MINIMISER_WORDS, size)
    least = sliding_min(arrays.window_hashes(hashes, part), size - part + 1)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | (words.owner()[1 : len(inside)] != words.owner()[: len(inside) - 1])
    starts = np.flatnonzero(opens)
    borders = np.flatnonzero(np.append(opens | ~inside, True))
    ends = borders[np.searchsorted(borders, starts) + 1]
    return words, hashes, starts, ends, least[starts]


def _minimisers(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.pieces(batches):
            words, _, starts, _, least = super_windows(texts, size)
            row = np.searchsorted(words.first, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)), pa.array(least.view(np.int64))], ["doc_id", "minimiser"]
            )

    return docs.mapInArrow(run, "doc_id long, minimiser long")


def _wanted_runs(rows: pa.RecordBatch, texts: arrays.Texts, size: int):
    """The runs of :func:`super_windows` whose minimiser is in the row's list ``wanted``."""
    words, hashes, starts, ends, least = super_windows(texts, size)
    row = np.searchsorted(words.first, starts, side="right") - 1
    lists = rows.column("wanted")
    owner = arrays.mix(lists.value_parent_indices().to_numpy(zero_copy_only=False) + 1)
    wanted = np.sort(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ owner)
    _, found = arrays.find_sorted(wanted, least ^ arrays.mix(row + 1))
    return words, hashes, starts[found], ends[found], least[found], row[found]


def _packed(docs: DataFrame, size: int) -> DataFrame:
    """One row per wanted run with its words as one string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.pieces(batches):
            words, _, starts, ends, least, row = _wanted_runs(rows, texts, size)
            whole = texts.data.tobytes()
            low, high = words.starts[starts].tolist(), words.ends[ends + size - 2].tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(least.view(np.int64)),
                    rows.column("doc_id").take(pa.array(row)),
                    rows.column("version").take(pa.array(row)),
                    pa.array(starts - words.first[row]),
                    pa.array([whole[a:b] for a, b in zip(low, high)], pa.binary()),
                ],
                ["minimiser", "doc_id", "version", "start", "packed"],
            )

    return docs.mapInArrow(run, "minimiser long, doc_id long, version long, start long, packed binary")


def later_windows(rows: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Word ranges covered by windows that a smaller ``doc_id`` has too, among rows of whole buckets."""
    raw = rows.column("packed").to_pylist()
    texts = arrays.texts_from(raw)
    words = arrays.find_words(texts)
    windows = np.flatnonzero(arrays.within_text(words, size))
    row = words.owner()[windows]
    least = rows.column("minimiser").to_numpy().view(np.uint64)[row]
    keys = arrays.window_hashes(arrays.word_hashes(texts, words), size)[windows] ^ arrays.mix(least)
    doc = rows.column("doc_id").to_numpy()[row]
    order = np.lexsort((doc, keys))
    opens = np.ones(len(order), bool)
    opens[1:] = keys[order][1:] != keys[order][:-1]
    first = doc[order][opens][np.cumsum(opens) - 1]
    later = np.zeros(len(order), bool)
    later[order] = doc[order] > first
    start = rows.column("start").to_numpy()[row] + windows - words.first[row]
    row, start = row[later], start[later]
    # Neighbouring windows make one range.
    opens = np.ones(len(row), bool)
    opens[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    closes = np.append(opens[1:], True) if len(row) else opens
    held = pa.array(row[opens])
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id").take(held), rows.column("version").take(held), pa.array(start[opens]), pa.array(start[closes] + size)],
        ["doc_id", "version", "low", "high"],
    )


def _compare_buckets(packed: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("minimiser").to_numpy()
            # The last bucket of a batch may go on in the next one.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or waiting and waiting[-1].column("minimiser")[-1].as_py() != keys[0]:
                if cut:
                    waiting.append(batch.slice(0, cut))
                yield later_windows(pa.concat_batches(waiting), size)
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield later_windows(pa.concat_batches(waiting), size)

    return (
        packed.where("doc_id IS NOT NULL")
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(run, "doc_id long, version long, low long, high long")
    )


def _compare_windows(docs: DataFrame, size: int) -> DataFrame:
    """The same ranges from windows compared one by one, for minimisers with too many strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.pieces(batches):
            words, hashes, starts, ends, _, row = _wanted_runs(rows, texts, size)
            sizes = ends - starts
            at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            row = np.repeat(row, sizes)
            digests = [arrays.window_hashes(x, size)[at].view(np.int64) for x in (hashes, arrays.mix(hashes))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests[0]), pa.array(digests[1]),
                 rows.column("doc_id").take(pa.array(row)), rows.column("version").take(pa.array(row)),
                 pa.array(at - words.first[row])],
                ["a", "b", "doc_id", "version", "low"],
            )

    windows = docs.mapInArrow(run, "a long, b long, doc_id long, version long, low long")
    first = windows.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"))
    return windows.join(first, ["a", "b"]).where("doc_id > first_id").select(
        "doc_id", "version", "low", (F.col("low") + size).alias("high")
    )


def _versions(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``version``, which tells texts of one ``doc_id`` apart."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("version"))


def repeated_ranges(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``version`` and ``ranges``, the word ranges whose windows occur in a smaller ``doc_id``.

    ``version`` is a hash of the text. Texts without such a window are absent.
    Ranges may overlap.
    """
    texts = _versions(docs)
    minimisers = _minimisers(texts, window_words)
    shared = minimisers.groupBy("minimiser").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("size")
    )
    shared = keep(shared.where("low < high").select("minimiser", "size"))

    def with_wanted(some: DataFrame) -> DataFrame:
        wanted = minimisers.join(some.select("minimiser"), "minimiser").groupBy("doc_id").agg(
            F.collect_set("minimiser").alias("wanted")
        )
        return texts.join(wanted, "doc_id")

    found = _compare_buckets(_packed(with_wanted(shared.where(F.col("size") <= BUCKET_ROWS)), window_words), window_words)
    overfull = shared.where(F.col("size") > BUCKET_ROWS)
    if not overfull.isEmpty():
        found = found.union(_compare_windows(with_wanted(overfull), window_words))
    return found.groupBy("doc_id", "version").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the words that repeat an earlier document.

    A word goes if some window of ``window_words`` words covers it that also
    occurs in a document with a smaller ``doc_id``. All windows are judged on
    the texts as given. Returns ``doc_id``, ``text`` (remaining words joined by
    single spaces), ``n_words`` (before) and ``n_removed``. Null texts have no
    words and become empty. Rows without a ``doc_id`` lose nothing. Rows of one
    ``doc_id`` lose no words to each other, and each is judged by its own text.
    Other columns are ignored.
    """

    @F.arrow_udf("text string, n_words long, n_removed long")
    def without(column: pa.Array, ranges: pa.Array) -> pa.Array:
        kept, total, gone = [], [], []
        for text, cut in zip(arrays.texts_of(column).raw(), ranges):
            words = text.split()
            total.append(len(words))
            if cut.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                values = cut.values
                np.add.at(edges, values.field("low").to_numpy(), 1)
                np.add.at(edges, values.field("high").to_numpy(), -1)
                stays = np.cumsum(edges[:-1]) == 0
                words = [word for word, stay in zip(words, stays.tolist()) if stay]
            kept.append(b" ".join(words))
            gone.append(total[-1] - len(words))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
            ["text", "n_words", "n_removed"],
        )

    ranges = repeated_ranges(docs, window_words)
    return (
        _versions(docs).join(ranges, ["doc_id", "version"], "left")
        .select("doc_id", without("text", "ranges").alias("rest"))
        .select("doc_id", "rest.*")
    )
