"""Mix the documents of several sources so that each source gets its share of words.

A source that must give more words than it holds has all its documents taken
once for certain. The rest of its share is a sample without replacement in Pareto
order: every document draws a random number, its odds are divided by the odds of
the document's inclusion probability, and the lowest ratios are taken.

A plain sample of a source with few or very long documents could miss the
target by far. Documents are therefore graded by size. Each grade has a whole
number to give, so inclusion probabilities differ between grades, and what a
grade gives too much or too little is made up for by the next smaller one. The
random numbers of a grade are spread evenly, which fixes how many of them pass.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrawatch.operators import sequences
from migrawatch.session import store_step

SHARE = 1.5
WEIGHTS = (5, 2, 1)
MOST = 2
GRADES_PER_DOUBLING = 4
RANKED_TOGETHER = 50_000


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than blanks and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, share: float = SHARE, weights: tuple[float, ...] = WEIGHTS, most: float = MOST
) -> DataFrame:
    """Add ``source_no`` and ``target`` to a table with ``source`` and ``source_size``.

    Sources in code point order, null last, take the ``weights`` in turn and divide
    ``share`` times all words by them. A source gets at most ``most`` times its size;
    what it cannot take goes to the others by weight.
    """
    numbered = sequences.rank_by_sort(sizes, [], [F.asc_nulls_last("source")], "source_no")
    turn = (F.col("source_no") - 1) % len(weights) + 1
    numbered = store_step(numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)))
    limit = F.col("source_size") * F.lit(float(most))
    total = numbered.agg(F.sum("source_size")).first()[0] or 0
    # Words per unit of weight; it only rises while more sources reach their limit.
    level, before = 0.0, -1.0
    while level > before:
        full = limit <= F.col("weight") * level
        state = numbered.agg(F.sum(F.when(full, limit)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("open"))
        taken, left = state.first()
        before, level = level, (share * total - (taken or 0.0)) / left if left else math.inf
    return numbered.select(
        "source", "source_no", "source_size", F.least(limit, F.col("weight") * F.lit(level)).alias("target")
    )


def take_per_grade(grades: pd.DataFrame) -> pd.DataFrame:
    """Add ``take``, the number of documents to draw from each size grade of one source.

    ``grades`` has ``grade``, ``n`` documents, ``words``, the sampled ``part`` of the
    source's words and ``chance``, a random number that decides about fractions.
    """
    grades = grades.sort_values("grade", ascending=False)
    missing, take = 0.0, []
    for row in grades.itertuples():
        missing += row.part * row.words
        mean = row.words / row.n
        take.append(min(row.n, max(0, math.floor(missing / mean + row.chance))))
        missing -= take[-1] * mean
    return grades.assign(take=take)


def pareto_ratio(draw: Column, inclusion: Column) -> Column:
    """Odds of a random number divided by the odds of inclusion; null if nothing may be included."""
    return F.try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)


def mix_sources(
    docs: DataFrame,
    share: float = SHARE,
    weights: tuple[float, ...] = WEIGHTS,
    most: int = MOST,
    seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document, so that every source meets its target.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words that the source should give), ``copies`` and
    ``taken`` (``copies`` times ``size``). See ``source_targets`` for the targets.
    The same rows and ``seed`` always give the same mix.

    Null and empty texts have no words and are never taken. Rows without a source
    form a source of their own. Repeated rows are drawn one by one. An empty
    table gives an empty result, other columns are ignored.
    """
    text = F.col("text").cast("string")
    sized = store_step(docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        word_count(text).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 1).alias("draw"),
    ))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), share, weights, most)
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = store_step(targets.withColumn("certain", F.floor(ratio)).withColumn("part", ratio - F.floor(ratio)))
    graded = (
        sized.withColumnRenamed("source", "own")
        .join(targets, F.col("own").eqNullSafe(F.col("source")))
        .drop("own")
        .withColumn("grade", F.floor(F.log2(F.greatest("size", F.lit(1))) * GRADES_PER_DOUBLING + F.sign("size")))
    )
    grades = graded.where("size > 0").groupBy("source_no", "grade").agg(
        F.count("*").alias("n"), F.sum("size").alias("words"), F.first("part").alias("part")
    )
    chance = F.pmod(F.xxhash64(F.lit(seed), "source_no", "grade"), F.lit(1 << 30)) / float(1 << 30)
    plan = grades.withColumn("chance", chance).groupBy("source_no").applyInPandas(
        take_per_grade,
        "source_no int, grade long, n long, words long, part double, chance double, take long",
    )
    width = (1 << 63) // (sized.count() // RANKED_TOGETHER + 1)
    placed = sequences.rank_within(graded, ["source_no", "grade"], ["draw", "doc_id"], "place", width)
    order = pareto_ratio((F.col("place") - 0.5) / F.col("n"), F.col("take") / F.col("n"))
    copies = F.col("certain") + F.coalesce((order < 1).cast("long"), F.lit(0))
    return (
        placed.join(store_step(plan.select("source_no", "grade", "n", "take")), ["source_no", "grade"], "left")
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )
