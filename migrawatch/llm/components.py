"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawatch.session import cut_lineage as keep


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and
    loops do not matter, rows with a null are ignored. Returns ``node`` and
    ``root`` for every node of an edge.

    Each round hangs the larger neighbours of a node, and then its smaller
    ones, on the smallest node next to it, until the graph is a set of stars.
    The number of rounds grows with the logarithm of the longest path. All
    work is aggregation by node and joins on it, so no component is ever
    gathered in one place.
    """
    down = keep(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    nodes = down.select(F.col("a").alias("node")).union(down.select("b")).distinct()
    seen = None
    while True:
        both = down.union(down.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next"))
        least = least.select("node", F.least("node", "next").alias("root"))
        larger = (
            down.join(least, F.col("b") == F.col("node"))
            .select("a", F.col("root").alias("b"))
            .distinct()
        )
        least = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        smaller = larger.join(least, F.col("a") == F.col("node"))
        down = keep(
            smaller.select(F.explode(F.array(
                F.struct(F.col("b").alias("a"), F.col("root").alias("b")),
                F.struct(F.col("a"), F.col("root").alias("b")),
            )).alias("edge"))
            .select("edge.*")
            .where("a <> b")
            .distinct()
        )
        state = tuple(down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            break
        seen = state
    return nodes.join(down, nodes.node == down.a, "left").select(
        "node", F.coalesce("b", "node").alias("root")
    )
