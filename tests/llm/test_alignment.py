"""Token alignment: the same groups and counts as walking through the bytes one by one."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from migrawatch.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def byte_of_letter():
    """The visible letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def by_brute_force(texts):
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = byte_of_letter()

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[1:-1], 16)]) if second.is_byte(i) else text.replace("▁", " ").encode()

    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [piece(i) for i in b]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            rows.append((0, 0, None, []))
            continue
        ends_b, end = {}, 0
        for place, token in enumerate(bytes_b):
            end += len(token)
            ends_b[end] = place
        groups, links, end, from_a, from_b = [], [], 0, 0, 0
        for place, token in enumerate(bytes_a):
            end += len(token)
            if end in ends_b:
                last = ends_b[end]
                groups.append(",".join(map(str, a[from_a : place + 1])) + "|" + ",".join(map(str, b[from_b : last + 1])))
                links.append((a[place], b[last]))
                from_a, from_b = place + 1, last + 1
        rows.append((len(a), len(b), ";".join(groups), links))
    counts = Counter(link for *_, links in rows for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (i, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for i, (n_a, n_b, groups, links) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["alpha", "Größe", "42", "don't", "日本語", "😀", "\n", "  ", "re-entry", "naïve", "\t", "(x)"]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(40)]
    odd = [None, "", " ", "\n\n", "a▁b", "<s> </s> <|endoftext|> <0x41>", "a b\x00\x1c", "é ﬁ"]
    return made + made[:15] + odd + ["copy of one text"] * 30


# With 1 or 40 as the limit, most id pairs count as rare and are shuffled.
@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 40, 1])
def test_measures_equal_brute_force(make_docs, texts, frequent, monkeypatch):
    monkeypatch.setattr(alignment, "COPIED", 10)
    found = alignment.align_documents(make_docs(texts).repartition(3), frequent=frequent)
    assert sorted(map(tuple, found.collect())) == by_brute_force(texts)


def test_long_runs_of_blanks(make_docs):
    found = alignment.align_documents(make_docs(["a" + " " * 1_000_000 + "b"])).first()
    assert found.n_a > 0 and found.n_b > 0 and found.groups.count(";") + 1 == found.n_groups


def test_odd_rows(odd_docs, no_docs):
    found = alignment.align_documents(odd_docs)
    assert found.count() == odd_docs.count()
    assert found.where("groups is null").count() == 2
    assert alignment.align_documents(no_docs).count() == 0
