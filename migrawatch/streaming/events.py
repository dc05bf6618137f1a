"""The step event stream: progress, verdicts, failure windows, sessions, dedup.

Each job comes in two forms built from the same fold: a batch function over
a DataFrame of events (what the final state of the stream must equal), and
a ``run_*`` function that reads the table as a stream with an explicit
schema, keeps its progress in a checkpoint so that a restart neither loses
nor repeats input, and writes to a table.

Folds that are idempotent and order-free (``bool_or``, ``min``, ``max``,
``min_by``) make repeated deliveries and arrival order irrelevant. Jobs
over event-time windows use a watermark a little above the six-hour
lateness bound, so their state is bounded and no promised event is dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from migrawatch.operators.sequences import rank_by_sort
from migrawatch.sources.tables import SCHEMAS, table_path
from migrawatch.streaming.sink import compact, read_current, upsert_batches

LATENESS = "7 hours"
CLEANUP_STEP = "cleanup"
USAGE_STEP = "input-check"
SESSION_GAP_US = 15 * 60 * 1_000_000


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """A streaming source path for a table: its folder, or a glob naming its file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        return f"{path.toString()[:-1]}[{path.toString()[-1]}]"
    return path.toString()


def read_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, folder, name))


# --- step progress -------------------------------------------------------


def progress_partials(events: DataFrame, *more: Column) -> DataFrame:
    """Per ``(run_id, name)``: any failure, any done, first start, last end."""
    return events.groupBy("run_id", "name").agg(
        F.bool_or(F.col("done") & F.col("failed")).alias("any_failed"),
        F.bool_or(F.col("done")).alias("any_done"),
        F.min(F.when(~F.col("done"), F.col("ts"))).alias("started_at"),
        F.max(F.when(F.col("done"), F.col("ts"))).alias("ended_at"),
        *more,
    )


def merge_progress(partials: DataFrame, *more: Column) -> DataFrame:
    """Combine partial progress rows of the same step (associative, idempotent)."""
    return partials.groupBy("run_id", "name").agg(
        F.bool_or("any_failed").alias("any_failed"),
        F.bool_or("any_done").alias("any_done"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *more,
    )


def progress_state(partials: DataFrame, *more: str) -> DataFrame:
    state = (
        F.when(F.col("any_failed"), "FAILED").when(F.col("any_done"), "OK").otherwise("RUNNING")
    )
    return partials.select("run_id", "name", state.alias("state"), "started_at", "ended_at", *more)


def step_progress(events: DataFrame) -> DataFrame:
    """Current state of every run step: RUNNING, OK or FAILED."""
    return progress_state(progress_partials(events))


def stalled_steps(events: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Steps that started, never finished, and started long before the latest event."""
    partials = progress_partials(events)
    return stalled_from(partials, quiet_minutes)


def stalled_from(partials: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    latest = partials.agg(F.max(F.greatest("started_at", "ended_at")).alias("m")).first()["m"]
    if latest is None:
        return partials.sparkSession.createDataFrame([], "run_id long, name string, started_at timestamp")
    cutoff = F.lit(latest) - F.expr(f"INTERVAL {int(quiet_minutes)} MINUTES")
    return partials.where(
        ~F.col("any_done") & F.col("started_at").isNotNull() & (F.col("started_at") < cutoff)
    ).select("run_id", "name", "started_at")


def delivery_partials(events: DataFrame) -> DataFrame:
    """Progress per step with its number of event rows, repeated ones included."""
    return progress_partials(events, F.count(F.lit(1)).alias("deliveries"))


def merge_deliveries(partials: DataFrame) -> DataFrame:
    return merge_progress(partials, F.sum("deliveries").alias("deliveries"))


# --- run verdicts --------------------------------------------------------


def verdict_partials(events: DataFrame) -> DataFrame:
    failure = F.col("done") & F.col("failed") & (F.col("name") != CLEANUP_STEP)
    return events.groupBy("run_id").agg(
        F.min_by(F.col("name"), F.when(failure, F.struct("ts", "name"))).alias("failed_step"),
        F.min(F.when(failure, F.struct("ts", "name"))).alias("first_failure"),
        F.bool_or(F.col("done") & (F.col("name") == CLEANUP_STEP)).alias("cleanup_done"),
        F.max("ts").alias("last_ts"),
    )


def merge_verdicts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("run_id").agg(
        F.min_by(F.col("failed_step"), F.col("first_failure")).alias("failed_step"),
        F.min("first_failure").alias("first_failure"),
        F.bool_or("cleanup_done").alias("cleanup_done"),
        F.max("last_ts").alias("last_ts"),
    )


def verdict_state(partials: DataFrame) -> DataFrame:
    fs = F.col("failed_step")
    status = (
        F.when(fs == USAGE_STEP, "USAGE_ERROR")
        .when(fs.isNotNull(), "FAILED")
        .when(F.col("cleanup_done"), "PASSED")
        .otherwise("RUNNING")
    )
    return partials.select("run_id", status.alias("status"), "failed_step", "last_ts")


def run_verdicts(events: DataFrame) -> DataFrame:
    """Each run's current verdict from its events: RUNNING, PASSED, FAILED or USAGE_ERROR."""
    return verdict_state(verdict_partials(events))


# --- failure windows, dedup, sessions ------------------------------------


def failure_windows(events: DataFrame) -> DataFrame:
    """Done events, failures and failing runs per step name per ten-minute window."""
    done = events.dropDuplicates(["run_id", "name", "done"]).where("done")
    per_run = done.groupBy(F.window("ts", "10 minutes").alias("w"), "name", "run_id").agg(
        F.count(F.lit(1)).alias("done"), F.count_if("failed").alias("failures")
    )
    return per_run.groupBy(F.col("w.start").alias("window_start"), "name").agg(
        F.sum("done").cast("long").alias("done"),
        F.sum("failures").cast("long").alias("failures"),
        F.count_if(F.col("failures") > 0).cast("long").alias("runs_failed"),
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``(run_id, name, done)``."""
    # Rows equal in the key are equal throughout, so any representative will do.
    return events.groupBy("run_id", "name", "done").agg(F.min("failed").alias("failed"), F.min("ts").alias("ts"))


def run_sessions(events: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Activity sessions per run: a gap of more than the threshold starts a new one.

    A run holds a bounded number of events, so the per-run window is small.
    """
    distinct = events.dropDuplicates(["run_id", "name", "done"])
    w = Window.partitionBy("run_id").orderBy("ts", "name", "done")
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))
    marked = distinct.withColumn("_new", F.when(gap.isNull() | (gap > gap_us), 1).otherwise(0))
    numbered = marked.withColumn(
        "_s", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("run_id", "_s").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events")
    ).select("run_id", "session_start", "session_end", F.col("events").cast("long"))


def late_events(events_with_position: DataFrame) -> DataFrame:
    """Lateness per hour of event time, in arrival order.

    ``events_with_position`` carries ``pos``: the arrival position (file
    order, then row order). The greatest earlier ``ts`` is a running max,
    computed with the skew-safe bucketed scan over one global key.
    """
    staged = events_with_position.withColumn("_all", F.lit(0))
    w_max = _running_max_before(staged)
    lag_us = F.greatest(F.unix_micros(F.col("_prev_max")) - F.unix_micros("ts"), F.lit(0))
    with_lag = w_max.withColumn("_lag_us", F.coalesce(lag_us, F.lit(0)))
    return with_lag.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_if(F.col("_lag_us") > 10 * 60 * 1_000_000).cast("long").alias("late"),
        F.max(F.floor(F.col("_lag_us") / 1_000_000)).cast("long").alias("max_lag_s"),
    )


def _running_max_before(df: DataFrame, width: int = 1 << 20) -> DataFrame:
    """Add ``_prev_max``: the greatest ``ts`` over rows with a smaller ``pos``."""
    staged = df.withColumn("_b", F.expr(f"pos div {width}"))
    within = staged.withColumn(
        "_in", F.max("ts").over(Window.partitionBy("_all", "_b").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1))
    )
    per_bucket = staged.groupBy("_all", "_b").agg(F.max("ts").alias("_bmax"))
    carried = per_bucket.withColumn(
        "_carry", F.max("_bmax").over(Window.partitionBy("_all").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_bmax")
    return within.join(carried, ["_all", "_b"], "left").withColumn(
        "_prev_max", F.greatest("_in", "_carry")
    ).drop("_in", "_carry", "_b", "_all")


def with_arrival_position(events: DataFrame) -> DataFrame:
    """Add ``pos``: file rank in path order times 2^40 plus the row's index in its file."""
    meta = events.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    ranks = rank_by_sort(meta.select("_file").distinct(), [], [F.col("_file")], "_rank")
    position = (F.col("_rank") - 1).cast("long") * F.lit(1 << 40) + F.col("_row")
    return meta.join(ranks, "_file").withColumn("pos", position).drop("_file", "_row", "_rank")


# --- stream runners ------------------------------------------------------


def _fold_stream(events: DataFrame, fold, table: str, checkpoint: str) -> None:
    """Fold every micro-batch with ``fold`` and store it as that batch's version.

    The fold runs on the micro-batch as a plain DataFrame, so no unbounded
    streaming state is kept; the table of per-batch partial rows is the
    state, and folding it again gives the current result.
    """
    write = upsert_batches(table)

    def each(batch: DataFrame, batch_id: int) -> None:
        write(fold(batch), batch_id)

    q = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each).trigger(availableNow=True).start()
    q.awaitTermination()


def run_step_progress(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Fold the event stream into the step progress table.

    Each micro-batch is folded into partial rows and appended as a new batch
    version; the table's current state merges all versions with the same
    idempotent fold, so replaying a batch after a restart changes nothing.
    """
    events = read_stream(spark, folder, "step_events", files_per_trigger)
    table = os.path.join(out_dir, "step_progress")
    _fold_stream(events, progress_partials, table, checkpoint)
    return progress_state(merge_progress(read_current(spark, table)))


def run_compacted_progress(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Step progress with delivery counts, read from a stream table after compaction.

    Counts add up, unlike the other folds, which is right because readers see
    every batch exactly once.
    """
    events = read_stream(spark, folder, "step_events", files_per_trigger)
    table = os.path.join(out_dir, "step_deliveries")
    _fold_stream(events, delivery_partials, table, checkpoint)
    compact(spark, table, merge_deliveries)
    rows = merge_deliveries(read_current(spark, table))
    return progress_state(rows, "deliveries")


def run_stream_verdicts(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Keep each run's live verdict, upserted by ``run_id``."""
    events = read_stream(spark, folder, "step_events", files_per_trigger)
    table = os.path.join(out_dir, "run_verdicts")
    _fold_stream(events, verdict_partials, table, checkpoint)
    return verdict_state(merge_verdicts(read_current(spark, table)))


def run_stalled_steps(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Stalled steps from the streamed progress table."""
    events = read_stream(spark, folder, "step_events", files_per_trigger)
    table = os.path.join(out_dir, "step_progress_partials")
    _fold_stream(events, progress_partials, table, checkpoint)
    return stalled_from(merge_progress(read_current(spark, table)))


def run_dedupe_events(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Append each event once; copies within the lateness bound are dropped."""
    events = read_stream(spark, folder, "step_events", files_per_trigger)
    deduped = events.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["run_id", "name", "done"])
    table = os.path.join(out_dir, "events")
    q = (
        deduped.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.schema(SCHEMAS["step_events"]).parquet(table)


def run_failure_windows(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Append each ten-minute window once the watermark has passed its end."""
    events = read_stream(spark, folder, "step_events", files_per_trigger).withWatermark("ts", LATENESS)
    done = events.dropDuplicatesWithinWatermark(["run_id", "name", "done"]).where("done")
    per_run = done.groupBy(F.window("ts", "10 minutes").alias("w"), "name", "run_id").agg(
        F.count(F.lit(1)).alias("done"), F.count_if("failed").alias("failures")
    )
    per_window = per_run.groupBy(F.window(F.window_time("w"), "10 minutes").alias("w2"), "name").agg(
        F.sum("done").cast("long").alias("done"),
        F.sum("failures").cast("long").alias("failures"),
        F.count_if(F.col("failures") > 0).cast("long").alias("runs_failed"),
    ).select(F.col("w2.start").alias("window_start"), "name", "done", "failures", "runs_failed")
    table = os.path.join(out_dir, "failure_windows")
    q = (
        per_window.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(table)


def run_sessions_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Append each run session once the watermark has closed it."""
    events = read_stream(spark, folder, "step_events", files_per_trigger).withWatermark("ts", LATENESS)
    distinct = events.dropDuplicatesWithinWatermark(["run_id", "name", "done"])
    # A gap of exactly the threshold keeps the session; one microsecond more opens a new one.
    gap = f"{SESSION_GAP_US + 1} microseconds"
    sessions = distinct.groupBy("run_id", F.session_window("ts", gap).alias("s")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).cast("long").alias("events")
    ).select("run_id", "session_start", "session_end", "events")
    table = os.path.join(out_dir, "run_sessions")
    q = (
        sessions.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(table)
