"""Near duplicates, common lines and repeated passages against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from migrawatch.llm import lines, repeats, simhash
from migrawatch.llm.components import connected_components
from migrawatch.llm.cuckoo import CuckooFilter


def by_id(frame, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in frame.collect()}


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    roots = {row["node"]: row["root"] for row in found.collect()}
    assert roots == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 540)}


def test_no_edges_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = text.lower().split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in ("", "a", "a b c", "The quick brown fox jumps", "a b c d " * 9):
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("block", [3, 2048])
def test_links_connect_what_near_pairs_connect(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(150):
        value = rng.choice(sorted(values))
        for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5])):
            value ^= 1 << bit
        values.add(value)
    values = np.array(sorted(values), np.uint64)
    signed = values.view(np.int64).tolist()
    found = connected_components(
        simhash.near_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"))
    )
    roots = {row["node"]: row["root"] for row in found.collect()}
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    labels = np.array(signed)
    while True:
        new = np.array([labels[row].min() for row in near])
        if (new == labels).all():
            break
        labels = new
    assert [roots.get(x, x) for x in signed] == labels.tolist()


def test_simhash_groups_of_odd_rows(odd_docs, no_docs):
    rows = simhash.simhash_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    groups = {row["doc_id"]: row["component_id"] for row in rows}
    assert [groups[i] for i in range(7)] == [0, 0, 0, 3, 4, 4, 6]
    assert {row["fingerprint"] for row in rows if row["doc_id"] in (0, 1, 2)} == {"0" * 16}
    kept = simhash.keep_one_of_each(odd_docs, simhash.simhash_groups(odd_docs))
    assert kept.columns == odd_docs.columns
    assert sorted(row["doc_id"] or -1 for row in kept.collect()) == [-1, -1, 3, 4, 4, 6]
    assert simhash.simhash_groups(no_docs).count() == 0


def test_cuckoo_filter_forgets_only_what_is_deleted():
    keys = np.random.default_rng(3).integers(0, 2**63, 20_000).astype(np.uint64)
    table = CuckooFilter(1 << 13)
    assert table.insert(keys)
    assert table.contains(keys).all()
    table.delete(keys[:10_000])
    assert table.contains(keys[10_000:]).all()
    assert table.contains(keys[:10_000]).mean() < 0.01
    assert not CuckooFilter(4).insert(keys[:100])


def plain_lines(texts, least):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").lower()
    split = [(text or "").split("\n") for text in texts]
    counts = Counter(k for some in split for k in {key(line) for line in some})
    return ["\n".join(x for x in some if not key(x) or counts[key(x)] < least) for some in split]


@pytest.mark.parametrize("shard_keys", [0, lines.SHARD_KEYS])
def test_common_lines_go(make_docs, monkeypatch, shard_keys):
    monkeypatch.setattr(lines, "SHARD_KEYS", shard_keys)
    rng = random.Random(2)
    texts = ["\n".join(rng.choice([" Head", "head", "foot ", "", f"own {i}", f"few {i % 9}"]) for _ in range(6))
             for i in range(40)] + [None, ""]
    found = by_id(lines.deduplicate_lines(make_docs(texts), 5), "text")
    assert [found[i][0] for i in range(len(texts))] == plain_lines(texts, 5)


def test_deleting_documents_undoes_adding_them(make_docs):
    first = make_docs([f"all\nsome {i % 2}\nown {i}" for i in range(6)])
    second = make_docs([f"all\nsome {i % 2}\nnew {i}" for i in range(6)])
    counts = lines.count_lines(first)
    filters = lines.build_filters(counts, 5)
    more = lines.add_documents(counts, second)
    more_filters = lines.update_filters(filters, counts, more, 5)
    assert by_id(lines.drop_lines(first, more, more_filters, 5), "text")[1] == ("own 1",)
    back = lines.delete_documents(more, second)
    rows = lambda frame: sorted((bytes(r["key"]), r["n_docs"]) for r in frame.collect())
    assert rows(back) == rows(counts)
    back_filters = lines.update_filters(more_filters, more, back, 5)
    assert by_id(lines.drop_lines(first, back, back_filters, 5), "text")[1] == ("some 1\nown 1",)


def test_common_lines_of_odd_rows(odd_docs, no_docs):
    left = lines.deduplicate_lines(odd_docs, 2)
    assert left.columns == [*odd_docs.columns, "n_lines", "n_dropped"]
    found = by_id(left, "text", "n_lines", "n_dropped")
    assert found[0] == ("", 1, 0) and found[2] == (" \n\t\n", 3, 0) and found[4] == ("", 2, 2)
    assert left.count() == odd_docs.count()
    assert lines.deduplicate_lines(no_docs).count() == 0


def plain_removal(texts, size):
    seen, left = {}, []
    words = [(text or "").split() for text in texts]
    for number, some in enumerate(words):
        for i in range(len(some) - size + 1):
            seen.setdefault(tuple(some[i : i + size]), number)
    for number, some in enumerate(words):
        gone = set()
        for i in range(len(some) - size + 1):
            if seen[tuple(some[i : i + size])] < number:
                gone.update(range(i, i + size))
        left.append(" ".join(w for i, w in enumerate(some) if i not in gone))
    return left


@pytest.mark.parametrize("bucket_rows", [2, repeats.BUCKET_ROWS])
def test_repeated_passages_go(make_docs, monkeypatch, bucket_rows):
    monkeypatch.setattr(repeats, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(4)
    notice = " ".join(f"n{i}" for i in range(14))
    texts = [None, "", "a b"]
    for i in range(40):
        own = [rng.choice(["a", "b", f"w{rng.randrange(400)}"]) for _ in range(rng.randrange(30))]
        texts.append(" ".join([*own, *rng.choice([[], [notice], (texts[-1] or "").split()]), *own[:9]]))
    found = by_id(repeats.remove_repeats(make_docs(texts), 8), "text")
    assert [found[i][0] for i in range(len(texts))] == plain_removal(texts, 8)


@pytest.mark.parametrize("bucket_rows", [1, repeats.BUCKET_ROWS])
def test_texts_of_one_id_are_judged_apart(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(repeats, "BUCKET_ROWS", bucket_rows)
    rows = [(1, "a b c d"), (2, "x y z a b c d"), (2, "b c d"), (2, "b c d"), (2, "x y z"), (2, None), (3, "x y z q")]
    left = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 3)
    assert sorted((r["doc_id"], r["text"], r["n_removed"]) for r in left.collect()) == [
        (1, "a b c d", 0), (2, "", 0), (2, "", 3), (2, "", 3), (2, "x y z", 0), (2, "x y z", 4), (3, "q", 3),
    ]


def test_repeated_passages_of_odd_rows(odd_docs, no_docs):
    left = repeats.remove_repeats(odd_docs, 3)
    found = by_id(left, "text", "n_words", "n_removed")
    assert found[0] == ("", 0, 0) and found[5] == ("again", 4, 3) or found[5] == ("", 4, 4)
    assert found[4][2] == 0 and found[6][2] == 0 and left.count() == odd_docs.count()
    assert repeats.remove_repeats(no_docs).count() == 0
