"""Sequence packing: exact round trip, capacity and number of sequences."""

import math
import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from migrawatch.llm import packing


def places(counts, capacity):
    """All pieces as (sequence, offset, length), and the number of sequences."""
    runs, sequences = packing.plan_sequences(counts, capacity)
    runs = sorted(runs)
    found = []
    for run, following in zip(runs, [*runs[1:], None]):
        same = following is not None and following.length == run.length
        for nth in range((following.rank if same else counts[run.length]) - run.rank):
            found.append((run.sequence + nth // run.each, run.offset + nth % run.each * run.length, run.length))
    return sorted(found), sequences


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12), max_size=10))
def test_plan_places_every_piece_once_without_gaps(counts):
    found, sequences = places(counts, 24)
    assert sorted(length for _, _, length in found) == sorted(x for x, n in counts.items() for _ in range(n))
    ends = {}
    for sequence, offset, length in found:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert all(end <= 24 for end in ends.values()) and len(ends) == sequences
    total = sum(x * n for x, n in counts.items())
    assert math.ceil(total / 24) <= sequences <= max(1, math.ceil(2 * total / 24))


def test_dominance_finds_exact_pairs_that_best_fit_misses():
    assert places({6: 3, 4: 3, 5: 2}, 10)[1] == 4


def test_pieces_hold_the_token_ids(make_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(5)
    texts = [None, "", "end <|endoftext|> mark", "Größe 12\n\n  don't", "日本 😀 \x1c\x85"]
    texts += [" ".join(rng.choice(["alpha", "beta's", "42", "é"]) for _ in range(n)) for n in (30, 64, 700)]
    rows = packing.pack_documents(make_docs(texts), capacity=64).collect()
    for number, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == number), key=lambda r: r["piece"])
        assert [r["length"] for r in own[1:]] == [64] * (len(own) - 1)
        at = 0
        for piece, row in enumerate(own):
            part = ids[at : at + row["length"]]
            assert (row["piece"], row["start"], row["ids_crc32"]) == (piece, at, zlib.crc32(part.tobytes()))
            at += row["length"]
        assert at == len(ids)
    filled = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 64


def test_ranks_do_not_repeat_across_groups(odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(packing, "RANK_GROUP", 2)
    rows = packing.pack_documents(odd_docs).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows) >= odd_docs.count()
    assert packing.pack_documents(no_docs).count() == 0


def test_very_long_runs_of_white_space(make_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_200_000]
    rows = packing.pack_documents(make_docs(texts)).groupBy("doc_id").sum("length").collect()
    assert dict(map(tuple, rows)) == {i: len(tokenizer.encode(text).ids) + 1 for i, text in enumerate(texts)}
