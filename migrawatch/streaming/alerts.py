"""Live alerts for steps that run longer than their limit.

A stream keeps one small state row per step that can still change. Every batch
folds its events into the state, looks at the clock of the events (the latest time
seen so far) and writes down which alerts were raised, updated or withdrawn. A step
that ended is forgotten once no late event can change it.

State and alerts of a batch go to folders with the batch's number and depend on the
batch before it alone. A batch that runs again after a stop replaces its own
folders, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.session import complete_versions
from migrawatch.streaming.events import read_stream
from migrawatch.streaming.sink import latest_per_key

LIMIT_SECONDS = 60
LATENESS = "7 hours"
KEYS = ["run_id", "name"]
ALERT = "started_at timestamp, alert_at timestamp, ended_at timestamp, failed boolean"
STATE = f"run_id long, name string, started_at timestamp, ended_at timestamp, failed boolean, alert struct<{ALERT}>"


def step_times(events: DataFrame) -> DataFrame:
    """Start, end and outcome of every step that ``events`` mention."""
    done = F.col("done")
    return events.groupBy(*KEYS).agg(
        F.min(F.when(~done, F.col("ts"))).alias("started_at"),
        F.max(F.when(done, F.col("ts"))).alias("ended_at"),
        F.bool_or(F.when(done, F.col("failed"))).alias("failed"),
    )


def alert_of(clock: Column, limit_seconds: int) -> Column:
    """The alert that a step deserves when the latest event happened at ``clock``, or null."""
    alert_at = F.col("started_at") + F.make_dt_interval(secs=F.lit(limit_seconds))
    return F.when(
        F.coalesce("ended_at", clock) > alert_at,
        F.struct("started_at", alert_at.alias("alert_at"), "ended_at", "failed"),
    )


def overdue_steps(events: DataFrame, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """All steps over their limit, as the stream reports them after its last event."""
    clock = events.agg(F.max("ts").alias("clock"))
    steps = step_times(events).crossJoin(F.broadcast(clock))
    return steps.select(*KEYS, alert_of(F.col("clock"), limit_seconds).alias("a")).where("a IS NOT NULL").select(*KEYS, "a.*")


def run_overdue_alerts(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    checkpoint: str,
    limit_seconds: int = LIMIT_SECONDS,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow ``step_events`` as a stream and return the alerts that stand in the end.

    ``out_dir/alerts`` gets a folder per batch with the alerts that changed;
    ``withdrawn`` marks those that a late event proved wrong.
    """
    states, alerts = f"{out_dir}/state", f"{out_dir}/alerts"

    def each(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        before = max((n for n in complete_versions(session, states) if n < number), default=None)
        old = session.createDataFrame([], STATE) if before is None else session.read.schema(STATE).parquet(f"{states}/version={before}")
        steps = old.unionByName(step_times(batch).withColumn("alert", F.lit(None).cast(f"struct<{ALERT}>")))
        steps = steps.groupBy(*KEYS).agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.bool_or("failed").alias("failed"), F.first("alert", ignorenulls=True).alias("before"),
        )
        clock = F.lit(steps.agg(F.max(F.greatest("started_at", "ended_at"))).first()[0])
        judged = steps.withColumn("alert", alert_of(clock, limit_seconds))
        judged.where(~F.col("alert").eqNullSafe(F.col("before"))).select(
            *KEYS, F.coalesce("alert", "before").alias("a"), F.col("alert").isNull().alias("withdrawn")
        ).select(*KEYS, "a.*", "withdrawn").write.mode("overwrite").parquet(f"{alerts}/batch_id={number}")
        settled = F.col("ended_at") < clock - F.expr(f"INTERVAL {LATENESS}")
        judged.where(~F.coalesce(settled, F.lit(False))).drop("before").write.mode("overwrite").parquet(
            f"{states}/version={number}"
        )

    stream = read_stream(spark, folder, "step_events", files_per_trigger).writeStream
    stream.option("checkpointLocation", checkpoint).foreachBatch(each).trigger(availableNow=True).start().awaitTermination()
    standing = latest_per_key(spark.read.parquet(alerts), KEYS).where(~F.col("withdrawn"))
    return standing.select(*KEYS, "started_at", "alert_at", "ended_at", "failed")
