"""Ranked search: the same results as scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from migrawatch.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def by_brute_force(docs, items, results):
    counted = [(i, Counter(terms_of(text))) for i, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_terms = sum(c.total() for _, c in counted)
    frequency = Counter(term for _, c in counted for term in c)
    found = []
    for item, text in items:
        scores = []
        for doc_id, counts in counted:
            length = 50 + 50 * counts.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * length))
                for t in set(terms_of(text)) if t in counts
            )
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:results])]
    return sorted(found)


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Éa", "x-1", "B2"]
    text = lambda n: " ".join(rng.choice(words[: rng.choice([8, 30, 63])]) for _ in range(n))
    docs = [text(rng.randint(1, 60)) for _ in range(400)]
    docs += docs[:40] + [None, "", "!!!", "w1 " * 5000]
    return list(enumerate(docs)), [(i, text(rng.randint(1, 12))) for i in range(30)] + [(30, None), (31, "none such")]


@pytest.mark.parametrize("block_terms, first_round", [(1_000_000, 4000), (60, 3)])
def test_ranks_equal_brute_force(spark, made_up, block_terms, first_round):
    docs, items = made_up
    found = search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id int, text string"),
        results=7, block_terms=block_terms, first_round=first_round,
    )
    assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == by_brute_force(docs, items, 7)


def test_node_pairs_are_left_out_without_a_loss():
    rng = np.random.default_rng(1)
    topics = rng.integers(0, 20, 3000)
    at = (topics[:, None] * 50 + np.sort(rng.random((3000, 50)).argsort(axis=1)[:, :10], axis=1)).ravel()
    documents = search.Vectors(np.arange(3001) * 10, at, rng.integers(1, 1000, 30000))
    items = search.Hierarchy(search.Vectors(np.arange(21) * 50, np.arange(1000), np.ones(1000, np.int64)))
    found = search.Search(items, 1000, np.zeros(20, np.int64), 5)
    found.add(np.arange(3000), documents)
    item, doc_id, score = found.best()
    totals = search.sums(documents.values, documents.first)
    for topic in range(20):
        mine = sorted((-totals[i], i) for i in np.flatnonzero(topics == topic))[:5]
        assert [(-s, i) for i, s in zip(doc_id[item == topic], score[item == topic])] == mine
    assert found.pairs < 3000 * 20 / 2


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(None, "same words"), (2, "one"), (2, "one again")], "item_id long, text string")
    found = search.rank_documents(odd_docs, items.withColumn("rank", items.item_id))
    rows = sorted((r.item_id or 0, r.rank, r.doc_id) for r in found.collect())
    assert rows == [(0, 1, 4), (0, 2, 4), (0, 3, 5), (2, 1, 3), (2, 2, 4), (2, 3, 4), (2, 4, 5)]
    assert search.rank_documents(no_docs, items).count() == 0
    assert search.rank_documents(odd_docs, items.limit(0)).count() == 0
