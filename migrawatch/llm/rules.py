"""Quality rules with cutoffs that provably spare good documents.

Fixed rules reject very short texts and texts that mostly repeat themselves.
Further measures reject what lies above a cutoff, and each language has its own
cutoffs. One half of the labelled documents chooses them and ranks the measures
by their use. The other half certifies them: an exact binomial test must show
that all measures together reject at most ``MAX_REJECTED`` of a language's good
documents. Measures join one by one, in their rank, until a test fails. Such an
order needs no correction, so the error probability ``ERROR`` is shared among
the languages alone.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrawatch.llm import arrays
from migrawatch.session import cut_lineage as keep

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_REJECTED = 0.01
ERROR = 0.05
STEPS = 100

SYMBOLS = np.zeros(256, bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
CAPITALS = arrays.byte_set((ord("A"), ord("Z")))
MEASURES = ("symbols", "duplicate_lines", "repeated_words", "capitals", "long_words")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def repeated_words(texts: arrays.Texts, words: arrays.Words, size: int = 3) -> np.ndarray:
    """Per text, the words inside runs of ``size`` words that the text holds twice or more."""
    windows = np.flatnonzero(arrays.within_text(words, size))
    keys = arrays.window_hashes(arrays.word_hashes(texts, words), size)[windows]
    keys ^= arrays.mix(words.owner()[windows] + 1)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words.starts), bool)
    for offset in range(size):
        covered[windows[twice] + offset] = True
    return _per_text(covered, words.first)


def _counts(column: pa.Array) -> pa.Array:
    parts = [np.empty((len(COUNTS), 0), np.int64)]
    for texts in arrays.column_pieces(column):
        data, offsets = texts
        words = arrays.find_words(texts)
        lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts.raw()]
        parts.append(np.array([
            np.diff(words.first),
            _per_text(~arrays.WHITE_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
            _per_text(SYMBOLS[data], offsets),
            [len(some) - len(set(some)) for some in lines],
            repeated_words(texts, words),
            _per_text(CAPITALS[data], offsets),
            [len(some) for some in lines],
        ], np.int64))
    return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)], list(COUNTS))


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules use; a null text has none of anything."""
    kind = ", ".join(f"{name} long" for name in COUNTS)
    return F.arrow_udf(_counts, kind)(text.cast("string"))


def measures() -> dict[str, Column]:
    """Each measure in whole steps from 0 to ``STEPS``; more is worse."""
    share = lambda part, whole: F.least(
        F.lit(STEPS), F.floor(STEPS * F.col(part) / F.greatest(F.lit(1), F.col(whole)))
    ).cast("int")
    return {
        "symbols": share("n_symbols", "n_words"),
        "duplicate_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
        "long_words": F.least(F.lit(STEPS), F.floor(F.col("word_chars") / F.greatest(F.lit(1), F.col("n_words")))).cast("int"),
    }


def spares_good(rejected: int, good: int, share: float, error: float) -> bool:
    """Whether seeing at most ``rejected`` of ``good`` is too unlikely if the true share were ``share``.

    This is the exact one-sided binomial test behind the Clopper-Pearson bound.
    """
    if rejected >= share * good:
        return False
    term = math.exp(
        math.lgamma(good + 1) - math.lgamma(rejected + 1) - math.lgamma(good - rejected + 1)
        + rejected * math.log(share) + (good - rejected) * math.log1p(-share)
    )
    total, count = 0.0, rejected
    while count >= 0 and term > total * 1e-15:
        total += term
        term *= count * (1 - share) / ((good - count + 1) * share)
        count -= 1
    return total <= error


def useful_cutoff(good: np.ndarray, bad: np.ndarray, share: float, error: float) -> tuple[float, int] | None:
    """The gain and place of the most useful safe cutoff, from the labelled documents at each step."""
    total = int(good.sum())
    best, gain = None, 0.0
    for cutoff in range(len(good) - 2, -1, -1):
        lost = int(good[cutoff + 1 :].sum())
        if not spares_good(lost, total, share, error):
            break
        value = bad[cutoff + 1 :].sum() / max(1, bad.sum()) - 10 * lost / total
        if value > gain + 1e-12:
            best, gain = (float(value), cutoff), value
    return best


def certified_measures(rejected: list[int], good: int, share: float, error: float) -> int:
    """How many measures may reject together.

    ``rejected`` holds, for each measure in its rank, the good documents that it
    rejects and no measure before it does.
    """
    total = 0
    for count, new in enumerate(rejected):
        total += new
        if not spares_good(total, good, share, error):
            return count
    return len(rejected)


def _above(cutoffs: dict[str, list[tuple[str, int]]], rejects) -> Column:
    """For each row, what ``rejects`` makes of its language's cutoffs; null for other languages.

    Languages and cutoffs are few: at most one per measure and language.
    """
    chosen = F.lit(None)
    for lang, own in sorted(cutoffs.items(), key=str):
        chosen = F.when(F.col("lang").eqNullSafe(F.lit(lang)), rejects(own)).otherwise(chosen)
    return chosen


def _first_rejecting(own: list[tuple[str, int]]) -> Column:
    """The rank of the first measure that rejects a row, or the number of measures."""
    return F.coalesce(*[F.when(F.col(name) > cutoff, i) for i, (name, cutoff) in enumerate(own)], F.lit(len(own)))


def learn_cutoffs(
    measured: DataFrame, labels: DataFrame, max_rejected: float = MAX_REJECTED, error: float = ERROR
) -> dict[str | None, list[tuple[str, int]]]:
    """Certified cutoffs of each language, as measures and their highest accepted step.

    ``measured`` has ``doc_id``, ``lang`` and the columns of :func:`measures`;
    ``labels`` has ``doc_id`` and ``label`` (1 for good). All labelled documents
    that pass the fixed rules take part, each in one half.
    """
    labels = labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    known = keep(
        measured.where("NOT base_failed").join(labels, "doc_id")
        .select("lang", "label", *MEASURES, (F.xxhash64("doc_id") > 0).alias("chooses"))
    )
    steps = known.where("chooses").select("lang", "label", F.explode(F.create_map(
        *[x for name in MEASURES for x in (F.lit(name), F.col(name))]
    )).alias("measure", "step"))
    tables: dict[str | None, dict[str, np.ndarray]] = {}
    for row in steps.groupBy("lang", "measure", "step", "label").count().collect():
        table = tables.setdefault(row["lang"], {}).setdefault(row["measure"], np.zeros((2, STEPS + 1), np.int64))
        table[int(row["label"] == 1), row["step"]] += row["count"]
    chosen = {}
    for lang, own in tables.items():
        found = [(useful_cutoff(table[1], table[0], max_rejected, error), name) for name, table in own.items()]
        ranked = sorted(((-best[0], name, best[1]) for best, name in found if best is not None))
        if ranked:
            chosen[lang] = [(name, cutoff) for _, name, cutoff in ranked]
    if not chosen:
        return {}
    tests = known.where("NOT chooses AND label = 1").select("lang", _above(chosen, _first_rejecting).alias("first"))
    rejected = {lang: np.zeros(len(own) + 1, np.int64) for lang, own in chosen.items()}
    for row in tests.dropna(subset=["first"]).groupBy("lang", "first").count().collect():
        rejected[row["lang"]][row["first"]] += row["count"]
    return {
        lang: own[: certified_measures(counts[:-1].tolist(), int(counts.sum()), max_rejected, error / len(chosen))]
        for (lang, own), counts in zip(chosen.items(), rejected.values())
    }


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document.

    Returns ``doc_id``, the counts, ``base_failed`` (fixed rules) and ``kept``.
    ``docs`` needs ``doc_id``, ``text`` and ``lang``; documents of a null
    ``lang`` are a language of their own. Null and empty texts fail the fixed
    rules. Without enough labels no cutoff is certified and only the fixed rules
    reject. Repeated rows are repeated in the result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = docs.select("doc_id", F.col("lang").cast("string"), text_counts(docs["text"]).alias("counts"))
    measured = keep(
        counted.select("doc_id", "lang", "counts.*").withColumn("base_failed", failed).withColumns(measures())
    )
    cutoffs = {lang: own for lang, own in learn_cutoffs(measured, labels).items() if own}
    rejected = F.coalesce(_above(cutoffs, lambda own: _first_rejecting(own) < len(own)), F.lit(False))
    return measured.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))
