"""Exact order statistics per group without sorting a whole group in one task.

The value at rank ``k`` of a group is found in two narrowing passes: counts
per value bucket locate the bucket holding rank ``k`` (a window over at most
one row per bucket), then counts per distinct value inside that one bucket
(at most ``bucket_width`` rows) locate the value. Every step is a partial
aggregate or a window over a bounded frame, so a group holding a third of
all rows costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16


def value_at_rank(
    df: DataFrame,
    keys: list[str],
    value: str,
    q_num: int,
    q_den: int,
    out: str,
    bucket_width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Per group, the value at 1-based rank ``ceil(n * q_num / q_den)`` ascending.

    ``value`` must be an integral column; nulls are ignored. Groups with no
    value give no row.
    """
    per_value = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", F.expr(f"`{value}` div {int(bucket_width)}"))
    )
    per_bucket = per_value.groupBy(*keys, "_b").agg(F.sum("_c").alias("_cb"))
    by_key = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    located = (
        per_bucket.withColumn("_n", F.sum("_cb").over(by_key))
        .withColumn("_before", F.coalesce(F.sum("_cb").over(ordered), F.lit(0)))
        .withColumn("_k", F.expr(f"(_n * {int(q_num)} + {int(q_den) - 1}) div {int(q_den)}"))
        .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_cb")))
        .select(*keys, "_b", "_before", "_k")
    )
    inside = per_value.join(located, [*keys, "_b"], "inner")
    within = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    picked = (
        inside.withColumn("_wb", F.coalesce(F.sum("_c").over(within), F.lit(0)) + F.col("_before"))
        .where((F.col("_wb") < F.col("_k")) & (F.col("_k") <= F.col("_wb") + F.col("_c")))
        .select(*keys, F.col(value).alias(out))
    )
    return picked
