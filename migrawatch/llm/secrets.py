"""Find secrets in texts, also inside encoded parts.

A text is scanned as it stands. Encoded parts (URL escapes, Unicode escapes,
base64, and zlib or gzip data inside base64) become texts of their own, which
are scanned and searched for further encoded parts until none is new. Large
packed data is unpacked and scanned chunk by chunk. Every decoded character remembers the original characters it came from, so a finding
at any depth has a span in the original text.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import zlib
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrawatch.llm import arrays

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
MIN_VALUE, MIN_ACCESS = 6, 20

ESCAPE = re.compile(r"((?:%[0-9A-Fa-f]{2})+)")
UNICODE_ESCAPE = re.compile(r"(\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}))")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}")
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_-]++={0,2}")
# Packed data is scanned in chunks of this many bytes. Each one repeats the end of the
# one before, so that a secret or encoded run up to that length is whole in one of them.
CHUNK = 8 << 20
OVERLAP = 1 << 20


class Layer(NamedTuple):
    """A text and, for each character, the original characters it stands for."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Secrets that stand in ``text`` itself, as kind, start and end."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _rewritten(layer: Layer, escape: re.Pattern, decode) -> Layer:
    """The layer with every ``escape`` replaced by what it stands for."""
    parts, starts, ends = [], [], []
    at = 0
    for piece in escape.split(layer.text):
        end = at + len(piece)
        plain = decode(piece) if escape.fullmatch(piece) else piece
        parts.append(plain)
        if len(plain) == len(piece):
            starts.append(layer.starts[at:end])
            ends.append(layer.ends[at:end])
        elif plain:
            # Several characters may come from one run of escapes.
            cuts = at + np.linspace(0, len(piece), len(plain) + 1).astype(int)
            starts.append(layer.starts[cuts[:-1]])
            ends.append(layer.ends[cuts[1:] - 1])
        at = end
    return Layer("".join(parts), np.concatenate(starts), np.concatenate(ends))


def _percent(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _encoding(data: bytes) -> str:
    """UTF-16 if every other of the first bytes is mostly zero, as in Latin text; else UTF-8."""
    start = data[:1024]
    for first, name in ((1, "utf-16-le"), (0, "utf-16-be")):
        if 4 * start[first::2].count(0) > len(start) and not start[1 - first :: 2].count(0):
            return name
    return "utf-8"


def _unpacked(data: bytes) -> Iterator[str]:
    """The text in zlib or gzip data, in overlapping chunks, up to the first damaged place."""
    if data[:2] != b"\x1f\x8b" and data[:1] != b"\x78":
        return
    unpacker, decoder, text = zlib.decompressobj(47), None, ""
    while not unpacker.eof:
        try:
            plain = unpacker.decompress(data, CHUNK)
            decoder = decoder or codecs.getincrementaldecoder(_encoding(plain))()
            new = decoder.decode(plain)
        except (zlib.error, UnicodeDecodeError):
            return
        if not plain:
            return
        text = text[-OVERLAP:] + new
        yield text
        data = unpacker.unconsumed_tail


def _joined(layer: Layer, spans: list[tuple[int, int]]) -> Layer:
    """The parts of a layer at ``spans`` as one text."""
    return Layer(
        "".join(layer.text[a:b] for a, b in spans),
        np.concatenate([layer.starts[a:b] for a, b in spans]),
        np.concatenate([layer.ends[a:b] for a, b in spans]),
    )


def _wrapped(layer: Layer, found: re.Match) -> list[Layer]:
    """Base64 runs that go on over several lines.

    All lines of a run but the last are equally long. The first may stand behind
    other text and be shorter, so each run is also read with the line before it.
    """
    lines = [m.span() for m in LINE.finditer(layer.text, *found.span())]
    width = [b - a for a, b in lines]
    runs, first = [], 0
    while first < len(lines):
        end = first + 1
        while end < len(lines) and width[end - 1] == width[first] >= width[end]:
            end += 1
        runs += [_joined(layer, lines[start:end]) for start in {first, max(0, first - 1)} if end - start > 1]
        first = end
    return runs


def _from_base64(layer: Layer, wrapped: bool = False) -> Iterator[Layer]:
    """What a layer of base64 stands for; a ``wrapped`` one may end in a word that is not part of it."""
    run = layer.text.rstrip("=")
    if len(run) % 4 == 1:
        if not wrapped:
            return
        run = run[:-1]
    try:
        data = base64.b64decode(run.replace("-", "+").replace("_", "/") + "=" * (-len(run) % 4))
    except binascii.Error:
        return
    last = len(layer.text) - 1
    packed = False
    for text in _unpacked(data):
        packed = True
        yield Layer(text, np.broadcast_to(layer.starts[0], len(text)), np.broadcast_to(layer.ends[last], len(text)))
    if packed:
        return
    encoding = _encoding(data)
    try:
        text = data.decode(encoding)
    except UnicodeDecodeError as error:
        if not wrapped:
            return
        text = data[: error.start].decode(encoding)
    if text:
        # Three bytes come from four characters.
        widths = np.array([len(character.encode(encoding)) for character in text])
        after = np.cumsum(widths)
        yield Layer(text, layer.starts[(after - widths) // 3 * 4], layer.ends[np.minimum(-(-after // 3) * 4 - 1, last)])


def decoded_parts(layer: Layer) -> Iterator[Layer]:
    """Everything in a layer that decodes to text, one part at a time."""
    if "%" in layer.text:
        yield _rewritten(layer, ESCAPE, _percent)
    if "\\" in layer.text:
        character = lambda escape: chr(int(escape[2:], 16))
        yield _rewritten(layer, UNICODE_ESCAPE, character)
    for run in BASE64.finditer(layer.text):
        yield from _from_base64(_joined(layer, [run.span()]))
    for runs in WRAPPED.finditer(layer.text):
        for run in _wrapped(layer, runs):
            yield from _from_base64(run, True)


def _mark(text: str, start: int) -> tuple[bytes, int]:
    """Tells layers apart without keeping their texts."""
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), start


def find_secrets(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain secrets, and secrets at any depth, each sorted by start and kind."""
    order = lambda spans: sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    plain = find_plain(text)
    deep = list(plain)
    if "%" in text or "\\" in text or BASE64.search(text):
        positions = np.arange(len(text) + 1)
        # Each entry yields the parts of one layer; a part is read to its end before the next.
        waiting = [decoded_parts(Layer(text, positions[:-1], positions[1:]))]
        seen = {_mark(text, 0)}
        while waiting:
            part = next(waiting[-1], None)
            if part is None:
                waiting.pop()
                continue
            # The same text at the same place has been scanned already.
            if not part.text or (mark := _mark(part.text, int(part.starts[0]))) in seen:
                continue
            seen.add(mark)
            deep += [(kind, int(part.starts[a]), int(part.ends[b - 1])) for kind, a, b in find_plain(part.text)]
            waiting.append(decoded_parts(part))
    return order(plain), order(deep)


def secrets(text: Column) -> Column:
    """``plain`` and ``all`` secrets of a text column, each a list of ``kind``, ``start`` and ``end``.

    Positions count characters, ends are exclusive. Null and empty texts have none.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    kind = "array<struct<kind:string,start:long,end:long>>"

    @F.arrow_udf(f"plain {kind}, all {kind}")
    def find(column: pa.Array) -> pa.Array:
        found = [find_secrets(text or "") for text in column.to_pylist()]
        record = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        return pa.StructArray.from_arrays(
            [pa.array([record(x[i]) for x in found], pa.list_(span)) for i in (0, 1)], ["plain", "all"]
        )

    return find(text.cast("string"))


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``plain`` and ``all`` secrets of every document; see :func:`secrets`."""
    return docs.select("doc_id", secrets(docs["text"]).alias("found")).select("doc_id", "found.*")
