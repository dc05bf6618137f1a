"""Source mix: targets, closeness to them, repeatability and the sampling itself."""

import random
from collections import Counter

import pandas as pd
import pytest

from migrawatch.llm import mixing


def expected_targets(sizes, share=1.5, weights=(5, 2, 1), most=2):
    """Share out in steps: whoever is above the limit stops there, the rest is shared anew."""
    left, open_sources, targets = share * sum(sizes), dict(enumerate(sizes)), {}
    while open_sources:
        total = sum(weights[i % 3] for i in open_sources)
        above = {i for i, size in open_sources.items() if left * weights[i % 3] / total >= most * size}
        if not above:
            targets |= {i: left * weights[i % 3] / total for i in open_sources}
            break
        for i in above:
            targets[i] = most * open_sources.pop(i)
            left -= targets[i]
    return [targets[i] for i in range(len(sizes))]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(8)
    rows = []
    for source, docs in [("B", 30), ("a", 400), ("b", 2000), ("é", 60), (None, 500)]:
        rows += [(len(rows) + i, "w " * int(rng.lognormvariate(3, 1.2)), source) for i in range(docs)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


def test_every_source_comes_near_its_target(corpus):
    found = mixing.mix_sources(corpus).toPandas()
    assert len(found) == corpus.count()
    sources = found.fillna({"source": "~"}).groupby("source").agg(
        size=("source_size", "first"), words=("size", "sum"), target=("target", "first"), taken=("taken", "sum")
    ).reindex(["B", "a", "b", "é", "~"])
    assert (sources["size"] == sources["words"]).all()
    assert sources["target"].tolist() == pytest.approx(expected_targets(sources["size"].tolist()))
    assert ((sources["taken"] - sources["target"]).abs() <= 0.01 * sources["target"] + 5).all()
    assert (found["taken"] == found["copies"] * found["size"]).all()
    assert (found["copies"] <= 2).all()


def test_same_rows_give_the_same_mix(corpus):
    first = mixing.mix_sources(corpus).select("doc_id", "taken").toPandas().sort_values("doc_id")
    again = mixing.mix_sources(corpus.repartition(11)).select("doc_id", "taken").toPandas().sort_values("doc_id")
    other = mixing.mix_sources(corpus, seed=2).select("doc_id", "taken").toPandas().sort_values("doc_id")
    assert first["taken"].tolist() == again["taken"].tolist() != other["taken"].tolist()


def test_documents_of_all_sizes_have_their_chance():
    grades = pd.DataFrame({"grade": [0, 8, 20], "n": [100, 30, 1], "words": [150, 300, 100], "part": 0.3})
    drawn = Counter()
    for i in range(1000):
        taken = mixing.take_per_grade(grades.assign(chance=[(i * k % 1000) / 1000 for k in (1, 37, 613)]))
        drawn.update(dict(zip(taken["grade"], taken["take"])))
    # The one long document is drawn in about three of ten mixes.
    assert drawn[20] == pytest.approx(300, abs=5)
    assert 1.5 * drawn[0] + 10 * drawn[8] + 100 * drawn[20] == pytest.approx(0.3 * 550 * 1000, rel=0.01)


def test_ranking_in_groups_changes_nothing(corpus, monkeypatch):
    whole = mixing.mix_sources(corpus).select("doc_id", "copies").collect()
    monkeypatch.setattr(mixing, "RANKED_TOGETHER", 20)
    assert sorted(mixing.mix_sources(corpus).select("doc_id", "copies").collect()) == sorted(whole)


def test_odd_rows(odd_docs, no_docs):
    from pyspark.sql import functions as F

    found = mixing.mix_sources(odd_docs.withColumn("source", F.col("lang")).withColumn("grade", F.lit("x")))
    assert found.count() == odd_docs.count()
    assert found.where("size = 0 and taken > 0").count() == 0
    assert mixing.mix_sources(no_docs.withColumn("source", F.col("lang"))).count() == 0
    blank = mixing.mix_sources(odd_docs.limit(3).withColumn("source", F.lit("s"))).collect()
    assert {(r.size, r.target, r.taken) for r in blank} == {(0, 0.0, 0)}
