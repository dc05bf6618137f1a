"""Quality scores from a logistic regression over hashed word n-grams.

N-grams of one to three words count twice: as they stand, and as outlines, in
which runs of letters, digits or equal signs are one character and which note
whether one of the two words before is the same. Outlines let the model judge
words it has never seen. All n-grams are hashed into one weight vector, learned with
follow-the-regularised-leader updates, so that a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.llm import arrays
from migrawatch.llm.samples import TRAINING_ROWS, labelled_texts

WEIGHTS = 1 << 20
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1

_OUTLINE = np.arange(256, dtype=np.uint8)
for _first, _last in (("a", "z"), ("A", "Z"), ("0", "9")):
    _OUTLINE[ord(_first) : ord(_last) + 1] = ord(_first)
_OUTLINE[0x80:] = ord("a")


def outlines(texts: arrays.Texts, words: arrays.Words) -> np.ndarray:
    """A hash of each word's outline."""
    kinds = _OUTLINE[texts.data]
    stays = np.ones(len(kinds), bool)
    stays[1:] = kinds[1:] != kinds[:-1]
    stays[words.starts] = True
    before = np.concatenate([[0], np.cumsum(stays)])
    short = arrays.Words(before[words.starts], before[words.ends], words.first)
    return arrays.word_hashes(arrays.Texts(kinds[stays], texts.offsets), short)


def ngrams(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the weight vector of all n-grams, and the text each belongs to."""
    words = arrays.find_words(texts)
    if not len(words.starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = arrays.word_hashes(texts, words)
    owner = words.owner()
    shapes = outlines(texts, words)
    for back in (1, 2):
        same = np.zeros(len(hashes), bool)
        same[back:] = (hashes[back:] == hashes[:-back]) & (owner[back:] == owner[:-back])
        shapes[same] ^= np.uint64(back)
    found, owners = [], []
    for size in (1, 2, 3):
        inside = arrays.within_text(words, size)
        for parts in (hashes, arrays.mix(shapes)):
            found.append(arrays.window_hashes(parts, size)[inside])
            owners.append(owner[: len(inside)][inside])
    return (np.concatenate(found) % np.uint64(WEIGHTS)).astype(np.int64), np.concatenate(owners)


class Learner:
    """Logistic regression with follow-the-regularised-leader updates."""

    def __init__(self, size: int = WEIGHTS):
        # The last weight belongs to a constant input.
        self.sums = np.zeros(size + 1)
        self.squares = np.zeros(size + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        sums, rate = self.sums[at], (BETA + np.sqrt(self.squares[at])) / ALPHA + L2
        return np.where(np.abs(sums) > L1, (np.sign(sums) * L1 - sums) / rate, 0.0)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        slope = (sigmoid(weights @ values) - label) * values
        old = self.squares[at]
        self.squares[at] = old + slope**2
        self.sums[at] += slope - (np.sqrt(self.squares[at]) - np.sqrt(old)) / ALPHA * weights


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def inputs(found: np.ndarray, size: int = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """One text's n-grams as positions and values; their squares sum to one, plus the constant."""
    at, counts = np.unique(found, return_counts=True)
    values = counts / max(1.0, np.sqrt((counts.astype(float) ** 2).sum()))
    return np.append(at, size), np.append(values, 1.0)


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from ``labels`` (``doc_id``, ``label``: 1 for good) of about ``limit`` documents at most.

    The updates depend on their order, so one task reads this bounded sample in
    the order of a hash of the ids. Without labels all weights are zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner()
        for rows, texts in arrays.pieces(batches):
            found, owner = ngrams(texts)
            found = found[np.argsort(owner, kind="stable")]
            cuts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
            for label, low, high in zip(rows.column("label").to_pylist(), cuts, cuts[1:]):
                learner.learn(*inputs(found[low:high]), label)
        yield pa.RecordBatch.from_arrays(
            [pa.array([learner.weights().astype(np.float32).tobytes()], pa.binary())], ["weights"]
        )

    sample = labelled_texts(docs, labels, limit).repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    learned = sample.mapInArrow(run, "weights binary").first()
    return np.frombuffer(learned["weights"], np.float32) if learned else np.zeros(WEIGHTS + 1, np.float32)


def score_texts(texts: arrays.Texts, weights: np.ndarray) -> np.ndarray:
    found, owner = ngrams(texts)
    # Equal n-grams of a text are counted for the length of its vector.
    pairs = np.sort(owner * WEIGHTS + found)
    opens = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)])
    counts = np.diff(np.append(opens, len(pairs))).astype(float)
    owner, at = np.divmod(pairs[opens], WEIGHTS)
    length = np.sqrt(np.bincount(owner, counts**2, minlength=len(texts)))
    total = np.bincount(owner, counts * weights[at], minlength=len(texts))
    return sigmoid(total / np.maximum(1.0, length) + weights[-1])


def quality_score(spark: SparkSession, weights: np.ndarray, text: Column) -> Column:
    """The chance, from 0 to 1, that a text is good. Null and empty texts get the score of no n-grams."""
    held = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [score_texts(texts, held.value) for texts in arrays.column_pieces(column)]
        return pa.array(np.concatenate([*parts, np.empty(0)]))

    return score(text.cast("string"))
