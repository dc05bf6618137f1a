"""Skew-safe ordered scans within a key.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task; a key holding a third of all rows then decides the job's run time.
These helpers split each key's rows into fixed-width buckets of the ordering
column, scan inside a bucket with a window partitioned by ``(key, bucket)``,
and carry what earlier buckets left behind with a small per-bucket
aggregate. No window ever sees more than ``bucket_width`` rows of a key
beyond one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from migrawatch.session import cut_lineage

DEFAULT_BUCKET_WIDTH = 1 << 17

_B = "__bucket"


def _bucket(df: DataFrame, order: str | list[str], width: int) -> Column:
    """Bucket of a row: its first ordering column divided by ``width``.

    Truncating division is monotone in the ordering, which is all we need.
    Timestamps bucket by their microseconds since the epoch.
    """
    first = order if isinstance(order, str) else order[0]
    value = f"`{first}`"
    if isinstance(df.schema[first].dataType, (T.TimestampType, T.TimestampNTZType)):
        value = f"unix_micros({value})"
    return F.expr(f"{value} div {int(width)}")


def _cols(order: str | list[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


def _order_value(order: str | list[str]) -> Column:
    cols = _cols(order)
    return F.col(cols[0]) if len(cols) == 1 else F.struct(*cols)


def last_before(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    value: Column,
    out: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` strictly before each row.

    Rows are ordered by ``order`` (unique within a key) inside each ``keys``
    group. The result is null when no earlier row has a value.
    """
    v, vb, carry = "__v", "__last_in_bucket", "__carry_in"
    staged = df.withColumn(v, value).withColumn(_B, _bucket(df, order, bucket_width))
    within = staged.withColumn(
        out,
        F.last(v, ignorenulls=True).over(
            Window.partitionBy(*keys, _B).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    per_bucket = staged.groupBy(*keys, _B).agg(
        F.max_by(F.col(v), F.when(F.col(v).isNotNull(), _order_value(order))).alias(vb)
    )
    carried = per_bucket.withColumn(
        carry,
        F.last(vb, ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop(vb)
    return (
        within.join(carried, [*keys, _B], "left")
        .withColumn(out, F.coalesce(F.col(out), F.col(carry)))
        .drop(v, _B, carry)
    )


def rank_within(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    out: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its key by ``order``."""
    n, before = "__n", "__before"
    staged = df.withColumn(_B, _bucket(df, order, bucket_width))
    within = staged.withColumn(
        out, F.row_number().over(Window.partitionBy(*keys, _B).orderBy(*_cols(order)))
    )
    counts = staged.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias(n))
    offsets = counts.withColumn(
        before,
        F.coalesce(
            F.sum(n).over(
                Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop(n)
    return (
        within.join(offsets, [*keys, _B], "left")
        .withColumn(out, (F.col(out) + F.col(before)).cast("int"))
        .drop(_B, before)
    )


def next_value(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: Column,
    out: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the first non-null ``value`` strictly after each row."""
    neg = "__neg_order"
    flipped = df.withColumn(neg, -F.col(order))
    return last_before(flipped, keys, neg, value, out, bucket_width).drop(neg)


def rank_by_sort(df: DataFrame, keys: list[str], order: list, out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its key by ``order``.

    Unlike a window per key, this sorts globally: range partitioning splits
    a huge key over many tasks. Each sorted partition numbers its rows; the
    rows a key has in earlier partitions (one count per partition and key)
    give the offset. ``order`` must be a total order within a key.

    The numbered rows are used twice and their numbers depend on how they were
    dealt to partitions, so they are checkpointed first.
    """
    sorted_ = cut_lineage(df.orderBy(*[F.col(k) for k in keys], *order).select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")
    ))
    counts = sorted_.groupBy(*keys, "__pid").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")
    )
    offsets = counts.withColumn(
        "__before",
        F.coalesce(
            F.sum("__n").over(Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("__n")
    return (
        sorted_.join(offsets, [*keys, "__pid"])
        .withColumn(out, (F.col("__mid") - F.col("__first") + F.col("__before") + 1).cast("int"))
        .drop("__pid", "__mid", "__first", "__before")
    )
