"""Benchmark contamination and secrets. All credentials here are made up for the tests."""

import base64
import gzip
import random
from urllib.parse import quote

import pytest

from migrawatch.llm import contamination, secrets


@pytest.mark.parametrize("limit", [1, contamination.AUTOMATON_BYTES])
def test_contamination_marks_words_and_original_characters(spark, make_docs, limit):
    items = [("q1", "One two three FOUR"), ("q2", "short"), ("q3", None), (None, "one two three"), ("q4", " .,")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    texts = ["Äh: one, TWO -- three four five", "shorter", "a SHORT one", None, "one two four three", ""]
    found = {
        row["doc_id"]: row
        for row in contamination.find_contamination(make_docs(texts), benchmark, 3, limit).collect()
    }
    assert [tuple(r) for r in found[0]["ranges"]] == [(1, 5)] and found[0]["items"] == ["q1"]
    (start, end), = found[0]["spans"]
    assert texts[0][start:end] == "one, TWO -- three four"
    assert found[2]["items"] == ["q2"] and found[0]["n_words"] == 6
    assert not any(found[i]["ranges"] for i in (1, 3, 4, 5))
    kept = contamination.drop_contaminated(make_docs(texts), benchmark, 3)
    assert sorted(row["doc_id"] for row in kept.collect()) == [1, 3, 4, 5]


def test_contamination_of_odd_rows_and_tables(spark, odd_docs, no_docs):
    nothing = spark.createDataFrame([], "item_id string, text string")
    found = contamination.find_contamination(odd_docs, nothing)
    assert found.count() == odd_docs.count() and found.where("size(ranges) > 0").count() == 0
    assert contamination.find_contamination(no_docs, nothing).count() == 0


PLAIN = 'api_key: "abcdef-123456"'
encoded = lambda data: base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


@pytest.mark.parametrize("hidden", [
    quote(PLAIN, safe=""),
    quote(quote(PLAIN, safe=""), safe=""),
    encoded(PLAIN),
    encoded(encoded(encoded(PLAIN))),
    encoded(gzip.compress(PLAIN.encode())),
    encoded(f"\ufeffuser: me\r\n{PLAIN}\r\n"),
    encoded(PLAIN.encode("utf-16")),
    encoded(PLAIN.encode("utf-16-be")),
    encoded(gzip.compress(PLAIN.encode("utf-16-le"))),
    "".join(f"\\u{ord(c):04x}" for c in PLAIN),
])
def test_hidden_secrets_keep_their_place(hidden):
    text = f"é before {hidden} after"
    plain, found = secrets.find_secrets(text)
    assert [kind for kind, _, _ in found if kind == "assign"] and set(plain) <= set(found)
    for _, start, end in found:
        assert len("é before ") <= start < end <= len(text) - len(" after")


@pytest.mark.parametrize("hidden", [
    "password \\u003d hunter2222",
    "password %3D hunter2222",
    base64.encodebytes(b"x" * 50 + PLAIN.encode() + b" y" * 40).decode(),
    base64.encodebytes(gzip.compress(random.Random(1).randbytes(90).hex(" ").encode() + PLAIN.encode())).decode(),
])
def test_secrets_across_escapes_and_line_ends(hidden):
    text = f"before {hidden}\nafter"
    _, found = secrets.find_secrets(text)
    assert any(kind == "assign" and 7 <= start < end <= 7 + len(hidden) for kind, start, end in found)


@pytest.mark.parametrize("place", [0, 990, 5_000, 19_970])
def test_large_packed_data_is_scanned_whole(monkeypatch, place):
    monkeypatch.setattr(secrets, "CHUNK", 1000)
    monkeypatch.setattr(secrets, "OVERLAP", 100)
    filler = "é " * 10_000
    hidden = encoded(gzip.compress((filler[:place] + f" {encoded(PLAIN)} " + filler[place:]).encode()))
    _, found = secrets.find_secrets(f"before {hidden} after")
    assert ("assign", 7, 7 + len(hidden)) in found


def test_damaged_packed_data_is_scanned_up_to_the_damage():
    packed = gzip.compress(PLAIN.encode() + b" " + random.Random(2).randbytes(3000).hex(" ").encode())
    for data in (packed[: len(packed) // 2], packed[:-8]):
        _, found = secrets.find_secrets(encoded(data))
        assert [kind for kind, _, _ in found if kind == "assign"]


def test_plain_secrets_and_near_misses():
    text = "password=abc token = 'abcdef' AKIA" + "A1" * 8 + " AKIA12 " + "0af" * 8 + " ſecret=abcdef"
    plain, found = secrets.find_secrets(text)
    assert [(kind, text[a:b]) for kind, a, b in plain] == [
        ("assign", "token = 'abcdef"), ("access", "AKIA" + "A1" * 8), ("hex", "0af" * 8)
    ]
    assert found == plain


def test_secrets_of_odd_rows(odd_docs, no_docs):
    found = secrets.scan_documents(odd_docs)
    assert found.count() == odd_docs.count() and found.where("size(all) > 0").count() == 0
    assert secrets.scan_documents(no_docs).count() == 0
