"""Dry run of an ordered change log against a keyed table.

A change log row is ``seq, tag, op, <key>, after, undo_op, undo_after`` with
``op`` one of INSERT, UPDATE, DELETE and ``after`` the full after-image.
Changes apply in ``seq`` order; a change that cannot apply (INSERT of an
existing key, UPDATE or DELETE of a missing one) is a conflict and is
skipped.

Because an INSERT always leaves its key existing (applied or not) and a
DELETE always leaves it missing, whether a key exists before a change is
decided by the last INSERT or DELETE before it, or by the base table when
there is none. That turns the sequential rule into one ordered scan per key
(:mod:`migrawatch.operators.sequences`), which is skew-safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from migrawatch.operators.sequences import DEFAULT_BUCKET_WIDTH, last_before, next_value, rank_within

OPS = ("INSERT", "UPDATE", "DELETE")


def _image_cols(image_fields: list[str], source: str) -> list[Column]:
    return [F.col(f"{source}.{f}").alias(f) for f in image_fields]


def classify_changes(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Deduplicate the log and mark every change as applied or conflicting.

    Adds ``exists_before``, ``conflict``, ``applied`` and ``before`` (the row
    image just before an applied UPDATE or DELETE: the previous applied
    after-image, else the base row).
    """
    image_fields = [c for c in base.columns if c != key]
    log = changes.dropDuplicates(["seq"])
    base_rows = base.select(key, F.struct(*image_fields).alias("base_image"))
    staged = log.join(base_rows, key, "left")
    state = F.when(F.col("op") == "INSERT", F.lit(True)).when(F.col("op") == "DELETE", F.lit(False))
    marked = last_before(staged, [key], "seq", state, "_state_before", bucket_width)
    exists = F.coalesce(F.col("_state_before"), F.col("base_image").isNotNull())
    marked = (
        marked.withColumn("exists_before", exists)
        .withColumn(
            "conflict",
            F.when(F.col("op") == "INSERT", F.col("exists_before"))
            .when(F.col("op").isin("UPDATE", "DELETE"), ~F.col("exists_before"))
            .otherwise(F.lit(True)),
        )
        .withColumn("applied", ~F.col("conflict"))
        .drop("_state_before")
    )
    # Wrapped so that a null after-image still counts as the previous image.
    image = F.when(F.col("applied") & (F.col("op") != "DELETE"), F.struct(F.col("after").alias("img")))
    with_before = last_before(marked, [key], "seq", image, "_prev_image", bucket_width)
    before = F.when(
        F.col("applied") & F.col("op").isin("UPDATE", "DELETE"),
        F.when(F.col("_prev_image").isNotNull(), F.col("_prev_image.img")).otherwise(F.col("base_image")),
    )
    return with_before.withColumn("before", before).drop("_prev_image", "base_image")


def state_from(base: DataFrame, classified: DataFrame, key: str) -> DataFrame:
    """The table after the applied changes of ``classified``; last change wins."""
    image_fields = [c for c in base.columns if c != key]
    last = (
        classified.where("applied")
        .groupBy(key)
        .agg(F.max_by(F.struct("op", "after"), F.col("seq")).alias("_last"))
    )
    joined = base.join(last, key, "full_outer")
    kept = joined.where(F.col("_last").isNull() | (F.col("_last.op") != "DELETE"))
    return kept.select(
        key,
        *[
            F.when(F.col("_last").isNull(), F.col(f)).otherwise(F.col(f"_last.after.{f}")).alias(f)
            for f in image_fields
        ],
    )


def conflicts(classified: DataFrame, key: str) -> DataFrame:
    """One row per conflicting change with its reason."""
    return classified.where("conflict").select(
        "seq",
        key,
        "op",
        "tag",
        F.when(F.col("op") == "INSERT", "KEY_EXISTS")
        .when(F.col("op").isin("UPDATE", "DELETE"), "KEY_MISSING")
        .otherwise("BAD_OP")
        .alias("reason"),
    )


def derived_undo(classified: DataFrame, key: str) -> DataFrame:
    """The true inverse of every applied change, holding the before image."""
    return classified.where("applied").select(
        "seq",
        "tag",
        key,
        F.when(F.col("op") == "INSERT", "DELETE")
        .when(F.col("op") == "UPDATE", "UPDATE")
        .otherwise("INSERT")
        .alias("undo_op"),
        F.when(F.col("op") == "INSERT", F.lit(None)).otherwise(F.col("before")).alias("undo_after"),
    )


def tag_seq(changes: DataFrame, tag: str) -> int:
    """The greatest ``seq`` carrying ``tag``; an unknown tag is an error."""
    row = changes.where(F.col("tag") == tag).agg(F.max("seq").alias("t")).first()
    if row is None or row["t"] is None:
        raise ValueError(f"unknown release tag: {tag!r}")
    return int(row["t"])


def first_tag_of_log(changes: DataFrame) -> str:
    """The tag of the smallest ``seq`` that carries one."""
    row = (
        changes.where(F.col("tag").isNotNull())
        .agg(F.min_by("tag", "seq").alias("tag"))
        .first()
    )
    if row is None or row["tag"] is None:
        raise ValueError("the change log carries no release tag")
    return row["tag"]


def rollback(
    applied_state: DataFrame, classified: DataFrame, key: str, after_seq: int
) -> DataFrame:
    """Undo, with the supplied undo entries, applied changes with seq > ``after_seq``.

    Entries apply newest first, so for each key the entry of the smallest
    such ``seq`` decides. Keys without an entry keep their applied row.
    """
    image_fields = [c for c in applied_state.columns if c != key]
    undo = (
        classified.where(
            F.col("applied") & (F.col("seq") > F.lit(after_seq)) & F.col("undo_op").isNotNull()
        )
        .groupBy(key)
        .agg(F.min_by(F.struct("undo_op", "undo_after"), F.col("seq")).alias("_undo"))
    )
    joined = applied_state.withColumn("_present", F.lit(True)).join(undo, key, "full_outer")
    kept = joined.where(
        (F.col("_undo").isNull() & F.col("_present")) | (F.col("_undo.undo_op") != "DELETE")
    )
    return kept.select(
        key,
        *[
            F.when(F.col("_undo").isNull(), F.col(f)).otherwise(F.col(f"_undo.undo_after.{f}")).alias(f)
            for f in image_fields
        ],
    )


def multiset_diff(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs, as ``side, <columns>, n``.

    ``missing`` rows occur more often in ``expected``; ``unexpected`` rows more
    often in ``actual``. Grouping treats null as equal to null.
    """
    cols = expected.columns
    signed = expected.select(*cols, F.lit(1).alias("_w")).unionByName(
        actual.select(*cols, F.lit(-1).alias("_w"))
    )
    counted = signed.groupBy(*cols).agg(F.sum("_w").alias("_d")).where(F.col("_d") != 0)
    return counted.select(
        F.when(F.col("_d") > 0, "missing").otherwise("unexpected").alias("side"),
        *cols,
        F.abs("_d").cast("long").alias("n"),
    )


def check_undo_log(classified: DataFrame, key: str) -> DataFrame:
    """Compare every supplied undo entry with the true inverse of its change."""
    image_fields = [f.name for f in classified.schema["after"].dataType.fields]
    inverse_op = (
        F.when(F.col("op") == "INSERT", "DELETE").when(F.col("op") == "UPDATE", "UPDATE").otherwise("INSERT")
    )
    same_image = F.when(
        F.col("op") == "INSERT", F.col("undo_after").isNull()
    ).otherwise(
        F.reduce(
            F.array(*[F.col(f"undo_after.{f}").eqNullSafe(F.col(f"before.{f}")) for f in image_fields]),
            F.lit(True),
            lambda acc, x: acc & x,
        )
    )
    outcome = (
        F.when(F.col("conflict"), "NOT_APPLIED")
        .when(F.col("undo_op").isNull(), "MISSING")
        .when(F.col("undo_op") != inverse_op, "WRONG_OP")
        .when(~same_image, "WRONG_IMAGE")
        .otherwise("OK")
    )
    return classified.select("seq", key, "op", outcome.alias("outcome"))


def version_history(classified: DataFrame, key: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per applied change: its version, next applied seq and balances."""
    applied = classified.where("applied").select(
        key,
        "seq",
        "op",
        F.col("before.balance_cents").alias("balance_before"),
        F.when(F.col("op") != "DELETE", F.col("after.balance_cents")).alias("balance_after"),
    )
    ranked = rank_within(applied, [key], "seq", "version", bucket_width)
    nexted = next_value(ranked, [key], "seq", F.col("seq"), "next_seq", bucket_width)
    return nexted.select(
        key,
        "seq",
        F.col("version").cast("int"),
        "op",
        F.col("next_seq").cast("long"),
        F.col("balance_before").cast("long"),
        F.col("balance_after").cast("long"),
    )


def release_summary(classified: DataFrame, key: str) -> DataFrame:
    """Changes per release tag (untagged ones together) by op, with conflicts."""
    return classified.groupBy("tag").agg(
        F.count_if(F.col("op") == "INSERT").cast("long").alias("inserts"),
        F.count_if(F.col("op") == "UPDATE").cast("long").alias("updates"),
        F.count_if(F.col("op") == "DELETE").cast("long").alias("deletes"),
        F.count_if(F.col("conflict")).cast("long").alias("conflicts"),
        F.countDistinct(key).cast("long").alias("keys"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def states_at_tags(
    base: DataFrame, classified: DataFrame, key: str, active_status: str = "ACTIVE"
) -> DataFrame:
    """Size, active count and balance total of the table at every release tag.

    Instead of rebuilding the table once per tag, each key contributes the
    change its state makes between consecutive tags (a delta of row count,
    active count and balance); a running sum over the tags, one row per tag,
    gives every state at once. Work grows with the changes, not with
    keys times tags.
    """
    tags = (
        classified.where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.max("seq").alias("tag_seq"))
    )
    # Tag positions in order, numbered from 0; a change belongs to the interval
    # that the next tag at or after it closes.
    intervals = tags.select("tag_seq").distinct().select(
        "tag_seq", (F.row_number().over(Window.orderBy("tag_seq")) - 1).alias("_k")
    )
    marked = classified.join(
        intervals.select(F.col("tag_seq").alias("seq"), F.col("_k").alias("_closes")), "seq", "left"
    )
    dealt = last_before(marked, [], "seq", F.col("_closes"), "_closed")

    def contribution(exists: Column, status: Column, balance: Column) -> list[Column]:
        return [
            F.when(exists, 1).otherwise(0).cast("long"),
            F.when(exists & (status == active_status), 1).otherwise(0).cast("long"),
            F.when(exists, F.coalesce(balance, F.lit(0))).otherwise(0).cast("long"),
        ]

    per_interval = (
        dealt.where("applied")
        .withColumn("_k", F.coalesce(F.col("_closed") + 1, F.lit(0)))
        .groupBy(key, "_k")
        .agg(F.max_by(F.struct("op", "after"), F.col("seq")).alias("_last"))
    )
    w = Window.partitionBy(key).orderBy("_k")
    base_rows = base.select(key, F.struct(*[c for c in base.columns if c != key]).alias("_base"))
    seqd = per_interval.join(base_rows, key, "left").withColumn("_prev", F.lag("_last").over(w))
    new_exists = F.col("_last.op") != "DELETE"
    old_exists = F.when(F.col("_prev").isNotNull(), F.col("_prev.op") != "DELETE").otherwise(
        F.col("_base").isNotNull()
    )
    old_status = F.when(F.col("_prev").isNotNull(), F.col("_prev.after.status")).otherwise(F.col("_base.status"))
    old_balance = F.when(F.col("_prev").isNotNull(), F.col("_prev.after.balance_cents")).otherwise(
        F.col("_base.balance_cents")
    )
    new_c = contribution(new_exists, F.col("_last.after.status"), F.col("_last.after.balance_cents"))
    old_c = contribution(old_exists, old_status, old_balance)
    deltas = seqd.select(
        "_k",
        (new_c[0] - old_c[0]).alias("d_rows"),
        (new_c[1] - old_c[1]).alias("d_active"),
        (new_c[2] - old_c[2]).alias("d_balance"),
    ).groupBy("_k").agg(
        F.sum("d_rows").alias("d_rows"), F.sum("d_active").alias("d_active"), F.sum("d_balance").alias("d_balance")
    )
    base_totals = base.agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(n)
        for c, n in zip(contribution(F.lit(True), F.col("status"), F.col("balance_cents")), ["r", "a", "b"])
    ]).first()
    # One row per tag: the running sum runs over a frame of that size.
    running = Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)

    def total(start: int, delta: str) -> Column:
        return (F.lit(start) + F.coalesce(F.sum(delta).over(running), F.lit(0))).cast("long")

    totals = intervals.join(deltas, "_k", "left").select(
        "tag_seq",
        total(base_totals["r"], "d_rows").alias("rows"),
        total(base_totals["a"], "d_active").alias("active"),
        total(base_totals["b"], "d_balance").alias("balance_cents"),
    )
    return tags.join(totals, "tag_seq").select("tag", "tag_seq", "rows", "active", "balance_cents")


def hot_keys(classified: DataFrame, key: str, top: int = 20) -> DataFrame:
    """The ``top`` keys with the most changes of each release, with their conflict share.

    Untagged changes form one more group with a null tag. Ties go to the
    smaller key.
    """
    per_key = classified.groupBy("tag", key).agg(
        F.count("*").alias("changes"),
        F.count_if(F.col("op") == "UPDATE").alias("updates"),
        F.count_if("conflict").alias("conflicts"),
    )
    # Spark cuts each partition to its first ranks before the shuffle.
    rank = F.row_number().over(Window.partitionBy("tag").orderBy(F.desc("changes"), key))
    return per_key.select("tag", rank.alias("rank"), key, "changes", "updates", "conflicts").where(
        F.col("rank") <= top
    ).withColumn("conflict_share", F.col("conflicts") / F.col("changes"))


def release_range(changes: DataFrame, tag: str) -> tuple[int, int]:
    """The release of ``tag`` as ``(after, upto)``: its changes have ``after < seq <= upto``.

    A release ends at the greatest ``seq`` with its tag and starts behind the
    nearest earlier end of another one. An unknown tag is an error.
    """
    upto = tag_seq(changes, tag)
    ends = changes.where(F.col("tag") != tag).groupBy("tag").agg(F.max("seq").alias("end"))
    after = ends.where(F.col("end") < upto).agg(F.max("end")).first()[0]
    return -(1 << 63) if after is None else int(after), upto


def revert_range(classified: DataFrame, key: str, after: int, upto: int) -> DataFrame:
    """What taking out the changes with ``after < seq <= upto`` does to each key they changed.

    Returns ``<key>, outcome, changes, image``. A key that was changed again later
    is BLOCKED and keeps its row. Otherwise it is RESTORED to its row before the
    range, or REMOVED if it had none. ``image`` is the row afterwards, if any.
    """
    inside = (F.col("seq") > after) & (F.col("seq") <= upto)
    per_key = (
        classified.where("applied")
        .groupBy(key)
        .agg(
            F.count_if(inside).alias("changes"),
            F.min_by(F.struct("exists_before", "before"), F.when(inside, F.col("seq"))).alias("first"),
            F.max_by(F.struct("op", "after"), F.col("seq")).alias("last"),
            F.bool_or(F.col("seq") > upto).alias("later"),
        )
        .where(F.col("changes") > 0)
    )
    outcome = F.when(F.col("later"), "BLOCKED").when(F.col("first.exists_before"), "RESTORED").otherwise("REMOVED")
    image = F.when(F.col("later") & (F.col("last.op") != "DELETE"), F.col("last.after")).when(
        ~F.col("later") & F.col("first.exists_before"), F.col("first.before")
    )
    return per_key.select(key, outcome.alias("outcome"), "changes", image.alias("image"))


def reverted_state(state: DataFrame, reverted: DataFrame, key: str) -> DataFrame:
    """The table ``state`` after carrying out what ``revert_range`` decided."""
    back = reverted.where(F.col("outcome") == "RESTORED").select(
        key, *_image_cols([c for c in state.columns if c != key], "image")
    )
    changed = reverted.where(F.col("outcome") != "BLOCKED").select(key)
    return state.join(changed, key, "left_anti").unionByName(back)


def squashed(base: DataFrame, classified: DataFrame, key: str) -> DataFrame:
    """At most one change per key that together have the effect of the whole log.

    Returns ``<key>, op, after, before, changes``: the row images after and before,
    and how many applied changes the one replaces. Keys whose changes cancel out
    are left out.
    """
    image_fields = [c for c in base.columns if c != key]
    last = classified.where("applied").groupBy(key).agg(
        F.max_by(F.struct("op", "after"), F.col("seq")).alias("last"), F.count("*").alias("changes")
    )
    joined = last.join(base.select(key, F.struct(*image_fields).alias("before")), key, "left")
    gone, new = F.col("last.op") == "DELETE", F.col("before").isNull()
    same = F.lit(True)
    for field in image_fields:
        same = same & F.col(f"last.after.{field}").eqNullSafe(F.col(f"before.{field}"))
    op = F.when(gone & ~new, "DELETE").when(~gone & new, "INSERT").when(~gone & ~same, "UPDATE")
    return joined.select(
        key, op.alias("op"), F.when(~gone, F.col("last.after")).alias("after"), "before", "changes"
    ).where(F.col("op").isNotNull())


def squashed_undo(log: DataFrame, key: str) -> DataFrame:
    """The exact inverse of ``squashed``: ``<key>, op, after``."""
    op = F.when(F.col("op") == "INSERT", "DELETE").when(F.col("op") == "DELETE", "INSERT").otherwise("UPDATE")
    return log.select(key, op.alias("op"), F.col("before").alias("after"))
