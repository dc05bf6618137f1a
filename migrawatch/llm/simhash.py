"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Two fingerprints that differ in at most ``d`` bits
differ in at most ``d`` of their eight bytes, so they agree in at least
``8 - d`` byte positions. The inverted index therefore lists fingerprints under
each choice of ``8 - d`` positions and the bytes found there. Only pairs whose
tally of shared positional bytes reaches the guaranteed minimum ever meet in a
list; their bit distance is then checked.

Lists of single bytes would hold a 256th of all fingerprints each. Lists of
four bytes hold one in four thousand million, which keeps the index usable for
thousands of millions of documents. A list longer than ``BLOCK`` is compared
block against block in separate rows, so no task sees an unbounded list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from migrawatch.llm import arrays
from migrawatch.llm.components import connected_components
from migrawatch.session import cut_lineage as keep

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK = 2048


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one UTF-8 text, as an unsigned integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        spans = [(0, len(joined))]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        last = shingle_words - 1
        spans = zip((ends - lengths)[: len(words) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A text with fewer words than a shingle is one shingle; a null
    text or one without words has the fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.pieces(batches):
            values = np.array([fingerprint(x, shingle_words) for x in texts.raw()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def spanning_links(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever the pairs within ``max_distance`` bits connect.

    Fingerprints already reached are not compared again, so a dense group of
    n fingerprints gives n - 1 links rather than all pairs.
    """
    links = []
    rest = np.unique(values.astype(np.int64)).view(np.uint64)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= max_distance
            if near.any():
                found = rest[near]
                rest = rest[~near]
                links += [(int(one.view(np.int64)), x) for x in found.view(np.int64).tolist()]
                reached.extend(found)
    return links


def near_links(values: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints within ``max_distance`` bits.

    ``values`` has one column ``fingerprint`` without repeats. The links are
    enough to connect every two fingerprints that a chain of near pairs
    connects; they are not all pairs.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("the byte index needs a distance from 0 to 7 bits")
    positions = list(combinations(range(8), 8 - max_distance))
    masks = [sum(0xFF << (8 * p) for p in chosen) for chosen in positions]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    index = values.select(
        "fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("choice", "mask")
    ).select("choice", F.expr("fingerprint & mask").alias("shared"), "fingerprint")

    listed = Window.partitionBy("choice", "shared")
    block = F.floor((F.row_number().over(listed.orderBy("fingerprint")) - 1) / BLOCK).cast("int")
    posted = index.select(
        "choice", "shared", "fingerprint", block.alias("block"), F.count("*").over(listed).alias("length")
    ).where("length > 1")
    # A list of n blocks becomes one cell for every two blocks; most lists are a single cell.
    last = F.floor((F.col("length") - 1) / BLOCK).cast("int")
    cells = posted.select(
        "choice", "shared", "fingerprint", "block", F.explode(F.sequence(F.lit(0), last)).alias("other")
    ).select(
        "choice", "shared", "fingerprint",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    cells = cells.groupBy("choice", "shared", "low", "high").agg(F.collect_list("fingerprint").alias("members"))
    apart = f"size(members) = 2 AND bit_count(members[0] ^ members[1]) > {int(max_distance)}"
    cells = cells.where(f"size(members) > 1 AND NOT ({apart})").select("members")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            links = set()
            for members in frame.members:
                links.update(spanning_links(np.asarray(members), max_distance))
            yield pd.DataFrame(list(links), columns=["a", "b"], dtype="int64")

    return cells.mapInPandas(run, "a long, b long").distinct()


def simhash_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group. Documents with equal
    fingerprints are grouped, those without words too. Rows with a null
    ``doc_id`` stay and take part like others; repeated rows are repeated in
    the result. An empty table gives an empty result. Other columns are ignored.
    """
    known = keep(fingerprints(docs, shingle_words))
    first = known.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(first.select("fingerprint"), max_distance))
    linked = first.join(groups, first.fingerprint == groups.node).select("fingerprint", "root", "first_id")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    linked = linked.join(smallest, "root").select(F.col("fingerprint").alias("node"), "group_id")
    named = first.join(linked, first.fingerprint == linked.node, "left").select(
        F.col("fingerprint").alias("node"), F.coalesce("group_id", "first_id").alias("component_id")
    )
    return known.join(named, known.fingerprint == named.node, "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that are the first of their group, with all their columns.

    Rows without a ``doc_id`` cannot be told apart and stay.
    """
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
