"""Toxicity scores of documents.

Texts are first read through :mod:`migrawatch.llm.disguise`, so that disguised
words count like plain ones. The score then rests on a short list of telling
words and word beginnings that is learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.llm import arrays, disguise
from migrawatch.llm.samples import labelled_texts
from migrawatch.session import store_step

# Lengths of word beginnings in bytes, from vague to exact; zero is the whole word.
BEGINNINGS = (4, 5, 6, 0)
MIN_TOXIC = 4
# A known word occurs at least once in so many documents on average.
KNOWN_WORD_DOCUMENTS = 5_000
PRIOR_ROWS = 3
MIN_PRECISION = 0.5

# Small letters for capitals, and blanks for all that ends a word.
_SPLIT = arrays.LOWER.copy()
_SPLIT[np.frombuffer(b"\t\n\v\f\r.,;:?!\"'()", np.uint8)] = ord(" ")


class ToxicityModel(NamedTuple):
    """``marks`` are sorted hashes of telling word parts, ``shares`` how often they mean toxic text.

    ``words`` counts the words that documents hold often enough to be judged as they stand.
    """

    characters: np.ndarray
    marks: np.ndarray
    shares: np.ndarray
    base: float
    words: dict[str, int]


def _restored(texts: arrays.Texts, restorer: disguise.Restorer) -> arrays.Texts:
    plain = restorer.restore_all([raw.decode("utf-8", "replace") for raw in texts.raw()])
    return arrays.texts_from([text.encode() for text in plain])


_READER: list = [None, None]


def reader_of(model: ToxicityModel) -> disguise.Restorer:
    """The restorer of a model.

    A worker keeps the latest one with all words that it has read, also for
    other models with the same characters and known words.
    """
    kept, restorer = _READER
    if kept is not model:
        if kept is None or kept.words != model.words or not np.array_equal(kept.characters, model.characters):
            restorer = disguise.Restorer(model.characters, model.words)
        _READER[:] = model, restorer
    return restorer


def word_marks(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text each belongs to."""
    words = arrays.find_words(texts, ~disguise.IS_LETTER)
    owner = words.owner()
    starts, ends, kinds, owners = [], [], [], []
    for kind, size in enumerate(BEGINNINGS):
        fits = words.ends - words.starts >= size if size else slice(None)
        starts.append(words.starts[fits])
        ends.append(starts[-1] + size if size else words.ends)
        kinds.append(np.full(len(starts[-1]), kind, np.uint64))
        owners.append(owner[fits])
    parts = arrays.Words(np.concatenate(starts), np.concatenate(ends), words.first)
    # The last two bits tell a whole word from an equal beginning of another word.
    return arrays.word_hashes(texts, parts) & ~np.uint64(3) | np.concatenate(kinds), np.concatenate(owners)


def learn_characters(docs: DataFrame) -> np.ndarray:
    """The character model of all texts in ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(disguise.SYMBOLS**3, np.int64)
        for _, texts in arrays.pieces(batches):
            total += disguise.count_trigrams(texts)
        code = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], ["code", "count"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(run, "code long, count long")
    counts = np.zeros(disguise.SYMBOLS**3, np.int64)
    for row in rows.groupBy("code").agg(F.sum("count").alias("count")).collect():
        counts[row["code"]] = row["count"]
    return disguise.character_model(counts)


def known_words(docs: DataFrame) -> dict[str, int]:
    """Counts of the plain words that are usual in ``docs``, from all of them.

    They occur at least ``MIN_TOXIC`` times and once in ``KNOWN_WORD_DOCUMENTS`` texts,
    so that rare misspellings stay unknown however many texts there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in arrays.pieces(batches):
            data = pa.py_buffer(_SPLIT[texts.data])
            column = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(texts.offsets), data)
            word, count = pc.ascii_split_whitespace(column).flatten().value_counts().flatten()
            plain = pc.match_substring_regex(word, "^[a-z]{1,40}$")
            yield pa.RecordBatch.from_arrays([word.filter(plain).cast(pa.string()), count.filter(plain)], ["word", "count"])

    least = max(MIN_TOXIC, docs.count() / KNOWN_WORD_DOCUMENTS)
    rows = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, count long")
    rows = rows.groupBy("word").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return {row["word"]: row["count"] for row in rows.collect()}


def choose_marks(found: DataFrame, base: float) -> tuple[np.ndarray, np.ndarray]:
    """Telling marks and their precision.

    ``found`` has a row for each ``mark`` of each toxic document ``doc``, and how
    many clean documents hold the mark (``against``). The mark that explains most
    is taken first, and the most exact one among equals. Later ones are judged on
    documents not yet explained, so that words which merely stand in the same
    documents are not blamed.

    A mark that is the best one of all its documents would be taken before any
    other mark of these, so each round takes all such marks at once.
    """
    chosen: dict[int, float] = {}
    share = (F.col("support") + PRIOR_ROWS * base) / (F.col("support") + F.col("against") + PRIOR_ROWS)
    value = F.col("support") - 10.0 * F.col("against") + F.col("mark").bitwiseAND(F.lit(3)) / 10
    # Among equals the smallest mark, read as an unsigned number, is best.
    smallest = F.col("mark").bitwiseXOR(F.lit((1 << 63) - 1))
    while True:
        judged = (
            found.groupBy("mark", "against").agg(F.count("*").alias("support")).withColumn("share", share)
            .where((F.col("support") >= MIN_TOXIC) & (F.col("share") >= MIN_PRECISION))
            .select("mark", F.struct(value.alias("value"), smallest.alias("smallest"), "mark", "support", "share").alias("rank"))
        )
        live = store_step(found.join(judged, "mark"))
        best = live.groupBy("doc").agg(F.max("rank").alias("best")).select("doc", "best.*")
        taken = best.groupBy("mark", "support", "share").count().where("count = support").collect()
        if not taken:
            break
        chosen |= {row["mark"]: row["share"] for row in taken}
        marks = found.sparkSession.createDataFrame([(row["mark"],) for row in taken], "mark long")
        explained = live.join(marks, "mark").select("doc").distinct()
        found = live.select("doc", "mark", "against").join(explained, "doc", "left_anti")
    marks = np.array(list(chosen), np.int64).view(np.uint64)
    order = np.argsort(marks)
    return marks[order], np.array(list(chosen.values()), float)[order]


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) and the texts of ``docs``.

    The character model and known words cover all texts, telling marks all labelled ones.
    """
    characters = learn_characters(docs)
    none = np.empty(0)
    reading = docs.sparkSession.sparkContext.broadcast(ToxicityModel(characters, none, none, 0.0, known_words(docs)))
    known = store_step(labelled_texts(docs, labels, None))

    def toxic_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = reader_of(reading.value)
        for rows, texts in arrays.pieces(batches):
            marks, owner = word_marks(_restored(texts, restorer))
            cuts = np.searchsorted(np.sort(owner), np.arange(len(texts) + 1))
            marks = marks[np.argsort(owner, kind="stable")].view(np.int64)
            lists = [np.unique(marks[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int64()))], ["marks"])

    toxic = store_step(known.where("label = 1").select("text").mapInArrow(toxic_marks, "marks array<long>"))
    often = toxic.select(F.explode("marks").alias("mark")).groupBy("mark").count().where(F.col("count") >= MIN_TOXIC).toArrow()
    candidates = often.column("mark").to_numpy().view(np.uint64)
    order = np.argsort(candidates)
    candidates, support = candidates[order], often.column("count").to_numpy()[order]

    def clean_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = reader_of(reading.value)
        total = np.zeros(len(candidates), np.int64)
        for rows, texts in arrays.pieces(batches):
            marks, owner = word_marks(_restored(texts, restorer))
            at, held = arrays.find_sorted(candidates, marks)
            pairs = np.unique(owner[held] * len(candidates) + at[held])
            total += np.bincount(pairs % max(1, len(candidates)), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "count"])

    clean = known.where("label = 0").select("text")
    counted = clean.mapInArrow(clean_marks, "at long, count long").groupBy("at").agg(F.sum("count").alias("count")).toArrow()
    against = np.zeros(len(candidates), np.int64)
    against[counted.column("at").to_numpy()] = counted.column("count").to_numpy()
    n_toxic = toxic.count()
    base = (n_toxic + 1) / (n_toxic + clean.count() + 2)
    # The share of a mark only falls as documents are explained.
    telling = (support + PRIOR_ROWS * base) / (support + against + PRIOR_ROWS) >= MIN_PRECISION
    candidates, against = candidates[telling], against[telling]

    def telling_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("marks")
            at, held = arrays.find_sorted(candidates, lists.flatten().to_numpy().view(np.uint64))
            doc = batch.column("doc").to_numpy().repeat(lists.value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[held]), pa.array(candidates[at[held]].view(np.int64)), pa.array(against[at[held]])],
                ["doc", "mark", "against"],
            )

    numbered = toxic.select(F.monotonically_increasing_id().alias("doc"), "marks")
    found = store_step(numbered.mapInArrow(telling_marks, "doc long, mark long, against long"))
    chosen, shares = choose_marks(found, base)
    return ToxicityModel(characters, chosen, shares, base, reading.value.words)


def score_texts(texts: arrays.Texts, model: ToxicityModel, restorer: disguise.Restorer) -> np.ndarray:
    """The chance that each text is toxic, given its telling marks."""
    clean = np.full(len(texts), 1 - model.base / 2)
    if len(model.marks):
        marks, owner = word_marks(_restored(texts, restorer))
        at, known = arrays.find_sorted(model.marks, marks)
        np.minimum.at(clean, owner[known], 1 - model.shares[at[known]])
    return 1 - clean


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The score of a text column, from 0 to 1. Null and empty texts score low."""
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        restorer = reader_of(held.value)
        parts = [score_texts(texts, held.value, restorer) for texts in arrays.column_pieces(column)]
        return pa.array(np.concatenate([*parts, np.empty(0)]))

    return score(text.cast("string"))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every document.

    Null and empty texts get a low score like other texts without telling
    words. Repeated rows are repeated; other columns are ignored.
    """
    return docs.select("doc_id", toxicity_score(docs.sparkSession, model, docs["text"]).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.where(toxicity_score(docs.sparkSession, model, docs["text"]) < threshold)
