"""Find benchmark questions and answers inside training documents.

Texts are normalised to lower-case words joined by single spaces. Every run of
``WINDOW_WORDS`` words of a benchmark item is a pattern, and one Aho-Corasick
automaton holds all patterns, so a document is read once however many items
there are. Word positions lead back to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrawatch.llm import arrays

WINDOW_WORDS = 10
# Patterns of one automaton, which every worker holds in memory.
AUTOMATON_BYTES = 8 << 20

SEPARATORS = arrays.byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
SEPARATORS[ord("A") : ord("Z") + 1] = False
NORMAL = np.where(SEPARATORS, 0x20, arrays.LOWER).astype(np.uint8).tobytes()


def normal_words(text: bytes) -> list[bytes]:
    """Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(NORMAL).split()


def item_windows(text: str | None, size: int) -> list[str]:
    """All windows of an item; an item of fewer words is one window."""
    words = normal_words((text or "").encode())
    count = max(1, len(words) - size + 1) if words else 0
    # Bytes stand for characters, so that positions are byte positions.
    return [b" ".join(words[i : i + size]).decode("latin-1") for i in range(count)]


def build_automaton(windows: dict[str, tuple]) -> ahocorasick.Automaton:
    """``windows`` maps a window to the items that hold it. A space on each side keeps words whole."""
    automaton = ahocorasick.Automaton()
    for window, items in windows.items():
        automaton.add_word(f" {window} ", (window.count(" ") + 1, items))
    automaton.make_automaton()
    return automaton


@lru_cache(maxsize=2)
def _automaton_of(part: Broadcast) -> ahocorasick.Automaton:
    """The automaton of a sent part; a worker keeps it from one batch to the next."""
    return build_automaton(part.value)


def matches(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set]:
    """The number of words, merged word ranges that are hit, and the items found."""
    words = normal_words(text)
    joined = b" " + b" ".join(words) + b" "
    found = list(automaton.iter(joined.decode("latin-1")))
    if not found:
        return len(words), [], set()
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    ends = np.searchsorted(spaces, [end for end, _ in found]).tolist()
    ranges: list[tuple[int, int]] = []
    items: set = set()
    for start, end in sorted((end - size, end) for end, (_, (size, _)) in zip(ends, found)):
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
        else:
            ranges.append((start, end))
    for _, (_, held) in found:
        items.update(held)
    return len(words), ranges, items


def character_spans(text: bytes, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges as character positions of the original text."""
    if not ranges:
        return []
    words = arrays.find_words(arrays.texts_from([text]), SEPARATORS)
    characters = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return [(int(characters[words.starts[a]]) - 1, int(characters[words.ends[b - 1] - 1])) for a, b in ranges]


def benchmark_parts(benchmark: DataFrame, size: int, limit: int = AUTOMATON_BYTES) -> Iterator[dict[str, tuple]]:
    """Windows of the benchmark with their items, in parts of bounded size.

    Items arrive one partition at a time, so the caller never holds more than
    one part and one partition.
    """
    part: dict[str, set] = {}
    used = 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for row in rows.where("item_id IS NOT NULL").toLocalIterator():
        for window in item_windows(row["text"], size):
            if window not in part:
                used += len(window)
            part.setdefault(window, set()).add(row["item_id"])
        if used > limit:
            yield {window: tuple(items) for window, items in part.items()}
            part, used = {}, 0
    if part:
        yield {window: tuple(items) for window, items in part.items()}


def contamination(
    benchmark: DataFrame, text: Column, window_words: int = WINDOW_WORDS, limit: int = AUTOMATON_BYTES
) -> Column:
    """What a text column shares with the benchmark.

    The result is a struct of ``n_words``, ``ranges`` (hit words as start and
    end positions, end exclusive), ``spans`` (the same in characters of the
    original text) and ``items`` (sorted ``item_id`` strings).

    A benchmark that exceeds ``limit`` bytes of windows is looked for in several
    parts, each with its own automaton.
    """
    context = benchmark.sparkSession.sparkContext
    automata = [context.broadcast(part) for part in benchmark_parts(benchmark, window_words, limit)]
    pairs = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    kind = "array<struct<start:int,end:int>>"

    def search(raw: list[bytes]) -> list[tuple[int, list[tuple[int, int]], set]]:
        total = [(len(normal_words(text)), [], set()) for text in raw] if len(automata) != 1 else None
        for part in automata:
            automaton = _automaton_of(part)
            new = [matches(text, automaton) for text in raw]
            if total is None:
                return new
            total = [(n, merge_ranges(a + b), x | y) for (n, a, x), (_, b, y) in zip(total, new)]
        return total

    @F.arrow_udf(f"n_words long, ranges {kind}, spans {kind}, items array<string>")
    def find(column: pa.Array) -> pa.Array:
        raw = arrays.texts_of(column).raw()
        found = search(raw)
        spans = [character_spans(text, hit) for text, (_, hit, _) in zip(raw, found)]
        record = lambda ranges: [{"start": a, "end": b} for a, b in ranges]
        return pa.StructArray.from_arrays(
            [
                pa.array([n for n, _, _ in found], pa.int64()),
                pa.array([record(hit) for _, hit, _ in found], pairs),
                pa.array([record(x) for x in spans], pairs),
                pa.array([sorted(items) for _, _, items in found], pa.list_(pa.string())),
            ],
            ["n_words", "ranges", "spans", "items"],
        )

    return find(text.cast("string"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, limit: int = AUTOMATON_BYTES
) -> DataFrame:
    """``doc_id`` and the fields of :func:`contamination` for every document.

    Null and empty texts have no words and no hits; items without words or
    without an id never match; repeated rows are repeated in the result; other
    columns are ignored.
    """
    found = contamination(benchmark, docs["text"], window_words, limit).alias("found")
    return docs.select("doc_id", found).select("doc_id", "found.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no window of the benchmark, with all their columns."""
    return docs.where(F.size(contamination(benchmark, docs["text"], window_words)["ranges"]) == 0)


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
