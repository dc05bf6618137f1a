"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over runs of four letters.
The models share sorted arrays of n-gram keys, with one column per language, so
a lookup is a binary search. The arrays are files that every worker maps into
memory, so models may be larger than memory and keep every n-gram. The language with the lowest cross-entropy per
character wins; texts that fit their best model worse than nearly all known
texts of that language are flagged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache, reduce
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.llm import arrays
from migrawatch.session import cut_lineage as keep

ORDER = 4
ACCEPTED_SHARE = 0.995
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Every code point's lower-case letter, cut to 16 bits, or zero if it is no letter."""
    table = np.zeros(0x110000, np.uint64)
    for code in range(len(table)):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0]) & 0xFFFF or 1
    return table


def ngrams(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed runs of ``ORDER`` characters, the text of each, and the number of letters of each text.

    Everything between two words is one blank; texts begin after blanks.
    """
    pad = ORDER - 1
    decoded = [raw.decode("utf-8", "replace") for raw in texts.raw()]
    whole = "".join(part for text in decoded for part in ("\0" * pad, text))
    codes = letter_table()[np.frombuffer(whole.encode("utf-32-le", "replace"), "<u4")]
    sizes = np.array([len(text) + pad for text in decoded])
    owner = np.repeat(np.arange(len(decoded)), sizes)
    starts = np.cumsum(sizes) - sizes
    stays = codes != 0
    letters = np.bincount(owner[stays], minlength=len(decoded))
    stays[1:] |= codes[:-1] != 0
    inside = np.ones(len(codes), bool)
    for offset in range(pad):
        stays[starts + offset] = True
        inside[starts + offset] = False
    codes, owner, inside = codes[stays], owner[stays], inside[stays]
    keys = codes.copy()
    for back in range(1, ORDER):
        keys[back:] |= codes[:-back] << np.uint64(16 * back)
    return keys[inside], owner[inside], letters


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``lang``, ``ngram`` and ``count`` over all rows of ``docs`` that have a ``lang``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, pd.Series] = {}

        def flush(lang: str) -> pa.RecordBatch:
            counts = held.pop(lang)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts)), pa.array(counts.index.to_numpy().view(np.int64)),
                 pa.array(counts.to_numpy())], ["lang", "ngram", "count"],
            )

        for rows, texts in arrays.pieces(batches):
            keys, owner, _ = ngrams(texts)
            langs, names = pd.factorize(np.array(rows.column("lang").to_pylist(), object))
            for number, lang in enumerate(names):
                codes, found = pd.factorize(keys[langs[owner] == number])
                counts = pd.Series(np.bincount(codes, minlength=len(found)), index=found)
                held[lang] = counts.add(held[lang], fill_value=0).astype(np.int64) if lang in held else counts
                if len(held[lang]) > 500_000:
                    yield flush(lang)
        for lang in list(held):
            yield flush(lang)

    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).where("lang IS NOT NULL")
    return texts.mapInArrow(run, "lang string, ngram long, count long").groupBy("lang", "ngram").agg(
        F.sum("count").alias("count")
    )


class Level(NamedTuple):
    """Discounted shares of n-grams and the weight that their contexts leave to shorter ones."""

    keys: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


LEVEL_TYPES = Level(np.uint64, np.float32, np.uint64, np.float32)


class LanguageModels(NamedTuple):
    """``name`` begins the names of the files that hold the levels; see :func:`open_levels`."""

    languages: list[str]
    name: str
    worst: np.ndarray


def _level(keys: np.ndarray, lang: np.ndarray, counts: np.ndarray, discounts: np.ndarray) -> Level:
    """Interpolated Kneser-Ney shares from all counts of some contexts of one order."""
    all_keys, row = np.unique(keys, return_inverse=True)
    contexts, group = np.unique(keys >> np.uint64(16), return_inverse=True)
    discount = discounts[lang]
    total = np.zeros((len(contexts), len(discounts)))
    np.add.at(total, (group, lang), counts)
    taken = np.zeros((len(contexts), len(discounts)))
    np.add.at(taken, (group, lang), discount)
    shares = np.zeros((len(all_keys), len(discounts)), np.float32)
    shares[row, lang] = (counts - discount) / total[group, lang]
    left = np.where(total > 0, taken / np.maximum(total, 1), 1).astype(np.float32)
    return Level(all_keys, shares, contexts, left)


def _counts_by_order(counts: DataFrame) -> DataFrame:
    """``order``, ``lang``, ``ngram`` and ``count`` of the n-grams and of all shorter runs."""
    levels = []
    for order in range(ORDER, 0, -1):
        levels.append(counts.select(F.lit(order).cast("long").alias("order"), "lang", "ngram", "count"))
        # A shorter run counts as often as different characters stand before it.
        shorter = F.col("ngram").bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1))
        counts = counts.groupBy("lang", shorter.alias("ngram")).agg(F.count("*").alias("count"))
    return reduce(DataFrame.union, levels)


def build_models(counts: DataFrame) -> LanguageModels:
    """Models from the columns ``lang``, ``ngram`` and ``count``.

    Tasks turn sorted ranges of n-grams into shares, which pass through here
    block by block into the files of the models.
    """
    spark = counts.sparkSession
    rows = keep(_counts_by_order(counts))
    rare = rows.groupBy("order", "lang").agg(
        F.count_if(F.col("count") == 1).alias("once"), F.count_if(F.col("count") == 2).alias("twice")
    ).collect()
    languages = sorted({row["lang"] for row in rare})
    models = LanguageModels(languages, f"languages-{uuid.uuid4().hex}", np.full(len(languages), np.inf))
    if not languages:
        return models
    discounts = np.zeros((ORDER + 1, len(languages)))
    for row in rare:
        share = row["once"] / max(1, row["once"] + 2 * row["twice"])
        discounts[row["order"], languages.index(row["lang"])] = min(max(share, 0.1), 0.9)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 5), np.int64)
        for batch in chain(batches, [None]):
            ready = len(held)
            if batch is not None:
                held = np.concatenate([held, np.column_stack([column.to_numpy() for column in batch.columns])])
                # The last context may go on in the next batch.
                opens = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(1)) + 1
                ready = opens[-1] if len(opens) else 0
            done, held = held[:ready], held[ready:]
            for order in np.unique(done[:, 0]).tolist():
                _, context, last, lang, number = done[done[:, 0] == order].T
                keys = context.astype(np.uint64) << np.uint64(16) | last.astype(np.uint64)
                level = _level(keys, lang, number, discounts[order])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([order]), *[pa.array([part.tobytes()], pa.binary()) for part in level]],
                    ["order", *Level._fields],
                )

    blocks = (
        rows.select("order", F.shiftrightunsigned("ngram", 16).alias("context"),
                    F.col("ngram").bitwiseAND(F.lit(0xFFFF)).alias("last"), _number(languages).alias("lang"), "count")
        .repartitionByRange("order", "context").sortWithinPartitions("order", "context", "last")
        .mapInArrow(run, "order long, " + ", ".join(f"{field} binary" for field in Level._fields))
    )
    folder = Path(tempfile.mkdtemp(prefix="languages-"))
    paths = {(order, field): folder / f"{models.name}-{order}-{field}"
             for order in range(1, ORDER + 1) for field in Level._fields}
    with ExitStack() as stack:
        files = {part: stack.enter_context(path.open("wb")) for part, path in paths.items()}
        for row in blocks.toLocalIterator():
            for field in Level._fields:
                files[row["order"], field].write(row[field])
    for path in paths.values():
        spark.sparkContext.addFile(str(path))
    return models


def _number(languages: list[str]) -> Column:
    """The place of the column ``lang`` in ``languages``."""
    pairs = [F.lit(x) for number, lang in enumerate(languages) for x in (lang, number)]
    return F.create_map(*pairs)[F.col("lang")].cast("long")


@lru_cache(maxsize=4)
def open_levels(name: str, languages: int) -> list[Level]:
    """The levels of stored models, from single characters to the longest runs."""

    def part(order: int, field: str, kind: type) -> np.ndarray:
        values = np.asarray(np.memmap(SparkFiles.get(f"{name}-{order}-{field}"), kind, "r"))
        return values.reshape(-1, languages) if kind is np.float32 else values

    return [Level(*[part(order, *x) for x in zip(Level._fields, LEVEL_TYPES)]) for order in range(1, ORDER + 1)]


def costs(keys: np.ndarray, models: LanguageModels) -> np.ndarray:
    """Negative log-probability of each n-gram's last character, by language."""
    chance = np.full((len(keys), len(models.languages)), 1 / 0x10000, np.float32)
    for order, level in enumerate(open_levels(models.name, len(models.languages)), 1):
        short = keys & np.uint64((1 << 16 * order) - 1) if order < 4 else keys
        at, known = arrays.find_sorted(level.contexts, short >> np.uint64(16))
        chance[known] *= level.left[at[known]]
        at, known = arrays.find_sorted(level.keys, short)
        chance[known] += level.shares[at[known]]
    return -np.log(chance)


def cross_entropies(texts: arrays.Texts, models: LanguageModels) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character of each text under each model, and its number of letters."""
    keys, owner, letters = ngrams(texts)
    codes, found = pd.factorize(keys)
    table = costs(found, models)
    total = np.column_stack([np.bincount(owner, column[codes], minlength=len(texts)) for column in table.T])
    return total / np.maximum(1, np.bincount(owner, minlength=len(texts)))[:, None], letters


def train(docs: DataFrame) -> LanguageModels:
    """Learn from the ``text`` and ``lang`` of all ``docs``; rows without a ``lang`` are left out.

    The cross-entropy above which a text is flagged comes from all these texts too.
    """
    models = build_models(keep(count_ngrams(docs)))
    if not models.languages:
        return models
    held = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.pieces(batches):
            entropy, letters = cross_entropies(texts, held.value)
            own = rows.column("label").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(entropy[np.arange(len(own)), own]), pa.array(letters)],
                ["lang", "entropy", "letters"],
            )

    known = docs.where("lang IS NOT NULL").select(F.col("text").cast("string"), _number(models.languages).alias("label"))
    worst = (
        known.mapInArrow(run, "lang long, entropy double, letters long").where("letters > 0")
        .groupBy("lang").agg(F.percentile_approx("entropy", ACCEPTED_SHARE).alias("worst")).collect()
    )
    for row in worst:
        models.worst[row["lang"]] = row["worst"]
    return models


def language_of(spark: SparkSession, models: LanguageModels, text: Column) -> Column:
    """``lang``, ``score`` (0 to 1) and ``doubtful`` of a text column.

    Null texts and texts without letters are ``und`` with score 0. The score
    compares the best language with the others. A doubtful text fits its
    language worse than nearly all known ones; it may be in none of them.
    """
    held = spark.sparkContext.broadcast(models)

    @F.arrow_udf("lang string, score double, doubtful boolean")
    def identify(column: pa.Array) -> pa.Array:
        found, scores, doubts = [], [], []
        names = np.array([*held.value.languages, UNKNOWN], object)
        for texts in arrays.column_pieces(column):
            if len(names) == 1:
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
                doubtful = np.ones(len(texts), bool)
            else:
                entropy, letters = cross_entropies(texts, held.value)
                best = entropy.argmin(1)
                least = entropy[np.arange(len(best)), best]
                doubtful = (least > held.value.worst[best]) | (letters == 0)
                # Neighbouring characters are not independent, hence the root.
                score = 1 / np.exp((least[:, None] - entropy) * np.sqrt(letters)[:, None]).sum(1)
                best, score = np.where(letters > 0, best, len(names) - 1), np.where(letters > 0, score, 0.0)
            found += names[best].tolist()
            scores.append(score)
            doubts.append(doubtful)
        return pa.StructArray.from_arrays(
            [pa.array(found, pa.string()), pa.array(np.concatenate([*scores, np.empty(0)])),
             pa.array(np.concatenate([*doubts, np.empty(0, bool)]))], ["lang", "score", "doubtful"],
        )

    return identify(text.cast("string"))
