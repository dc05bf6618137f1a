"""Whole batches of texts as flat numpy arrays.

Python tasks see documents as Arrow record batches. The helpers here cut such
batches into pieces of bounded size and find all words of a piece at once, so
that no operator loops over characters or words in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)


class Texts(NamedTuple):
    """UTF-8 bytes of several texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def raw(self) -> list[bytes]:
        whole = self.data.tobytes()
        cuts = self.offsets.tolist()
        return [whole[a:b] for a, b in zip(cuts, cuts[1:])]


class Words(NamedTuple):
    """Byte ranges of all words; those of text ``i`` are ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array) -> Texts:
    """The flat form of an Arrow string column; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def texts_from(raw: list[bytes]) -> Texts:
    offsets = np.zeros(len(raw) + 1, np.int64)
    np.cumsum([len(x) for x in raw], out=offsets[1:])
    return Texts(np.frombuffer(b"".join(raw), np.uint8), offsets)


def pieces(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches so that each piece has about ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = texts_of(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(texts.offsets, texts.offsets[row] + limit, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            low, high = texts.offsets[row], texts.offsets[end]
            yield (
                batch.slice(row, end - row),
                Texts(texts.data[low:high], texts.offsets[row : end + 1] - low),
            )
            row = end


def column_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in pieces of bounded size."""
    for _, texts in pieces([pa.record_batch([column], ["text"])], limit=limit):
        yield texts


def find_words(texts: Texts, separators: np.ndarray = WHITE_SPACE) -> Words:
    """All maximal runs of bytes outside ``separators``, within each text."""
    data, offsets = texts
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    inside = ~separators[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    opens[cuts] = inside[cuts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def pick_words(words: Words, chosen: np.ndarray) -> Words:
    """The words for which ``chosen`` is true."""
    before = np.concatenate([[0], np.cumsum(chosen)])
    return Words(words.starts[chosen], words.ends[chosen], before[words.first])


_POWERS: list[np.ndarray] = []


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept between calls."""
    if not _POWERS or len(_POWERS[0]) < count:
        size = max(count, PIECE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _POWERS[:] = [
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
            for base in (_BASE, inverse)
        ]
    return _POWERS[0][:count], _POWERS[1][:count]


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _GOLDEN)


def word_hashes(texts: Texts, words: Words, table: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal in every process.

    ``table`` maps bytes first, for example upper to lower case.
    """
    codes = _BYTE_CODES if table is None else _BYTE_CODES[table]
    if not len(words.starts):
        return np.empty(0, np.uint64)
    return _range_hashes(codes[texts.data], words.starts, words.ends)


def hashes_of(raw: list[bytes]) -> np.ndarray:
    """The ``word_hashes`` of words given one by one."""
    texts = texts_from(raw)
    return word_hashes(texts, Words(texts.offsets[:-1], texts.offsets[1:], np.arange(len(texts) + 1)))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive entries, regardless of text borders."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    starts = np.arange(len(hashes) - size + 1)
    return _range_hashes(hashes, starts, starts + size)


def within_text(words: Words, size: int) -> np.ndarray:
    """For each run of ``size`` consecutive words, whether one text holds all of it."""
    count = len(words.starts) - size + 1
    if count <= 0:
        return np.zeros(0, bool)
    owner = words.owner()
    return owner[:count] == owner[size - 1 :]


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def find_sorted(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``values`` in the sorted ``table``, and which of them are there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values
