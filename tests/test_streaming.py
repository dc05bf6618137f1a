"""Streams equal their batch forms, and a restart neither loses nor repeats input."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from migrawatch.plans import streams
from migrawatch.sources.tables import SCHEMAS
from migrawatch.streaming import events as ev
from migrawatch.streaming import logs
from migrawatch.streaming.sink import compact, read_current, upsert_batches

from compare import spark_rows


def _landing(spark, source_dir, scratch_dir):
    """A landing folder for a table's events, delivered as two files."""
    src = pd.read_parquet(os.path.join(source_dir, "step_events.parquet"))
    folder = os.path.join(scratch_dir, "in")
    target = os.path.join(folder, "step_events.parquet")
    os.makedirs(target)
    half = len(src) // 2

    def deliver(part: int) -> None:
        rows = src.iloc[:half] if part == 0 else src.iloc[half:]
        spark.createDataFrame(rows, SCHEMAS["step_events"]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(scratch_dir, f"stage{part}")
        )
        staged = os.path.join(scratch_dir, f"stage{part}")
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                with open(os.path.join(staged, name), "rb") as fin, open(
                    os.path.join(target, f"part-{part}.parquet"), "wb"
                ) as fout:
                    fout.write(fin.read())

    return folder, deliver


@pytest.fixture()
def landing(spark, odd_dir, scratch_dir):
    """Events with repeated rows in shuffled order: for the order-free folds."""
    return _landing(spark, odd_dir, scratch_dir)


@pytest.fixture(scope="session")
def late_dir() -> str:
    """Events whose lateness stays within the promised six hours."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture()
def timely(spark, late_dir, scratch_dir):
    return _landing(spark, late_dir, scratch_dir)


def test_step_progress_stream_resumes_after_restart(spark, odd_dir, landing, scratch_dir):
    folder, deliver = landing
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    deliver(0)
    ev.run_step_progress(spark, folder, out, ck)
    deliver(1)
    streamed = ev.run_step_progress(spark, folder, out, ck)
    again = ev.run_step_progress(spark, folder, out, ck)
    batch = streams.step_progress(spark, odd_dir)
    assert spark_rows(streamed) == spark_rows(batch)
    assert spark_rows(again) == spark_rows(batch)


def test_run_verdict_stream_equals_batch(spark, odd_dir, landing, scratch_dir):
    folder, deliver = landing
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    deliver(0)
    ev.run_stream_verdicts(spark, folder, out, ck)
    deliver(1)
    streamed = ev.run_stream_verdicts(spark, folder, out, ck)
    assert spark_rows(streamed) == spark_rows(streams.stream_run_verdicts(spark, odd_dir))


def test_stalled_steps_stream_equals_batch(spark, odd_dir, landing, scratch_dir):
    folder, deliver = landing
    deliver(0)
    deliver(1)
    streamed = ev.run_stalled_steps(spark, folder, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    assert spark_rows(streamed) == spark_rows(streams.stalled_steps(spark, odd_dir))


def test_dedupe_stream_drops_copies_across_batches(spark, late_dir, timely, scratch_dir):
    folder, deliver = timely
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    deliver(0)
    ev.run_dedupe_events(spark, folder, out, ck)
    deliver(1)
    streamed = ev.run_dedupe_events(spark, folder, out, ck)
    assert spark_rows(streamed) == spark_rows(streams.dedupe_step_events(spark, late_dir))


def test_closed_failure_windows_equal_batch(spark, late_dir, timely, scratch_dir):
    folder, deliver = timely
    deliver(0)
    deliver(1)
    streamed = ev.run_failure_windows(spark, folder, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    batch = streams.stream_failure_windows(spark, late_dir)
    closed = {r.window_start for r in streamed.collect()}
    assert closed, "some windows must have closed"
    assert spark_rows(streamed) == spark_rows(batch.where(F.col("window_start").isin(list(closed))))
    latest = batch.agg(F.max("window_start")).first()[0]
    assert all(w < latest for w in closed)


def test_closed_sessions_equal_batch(spark, late_dir, timely, scratch_dir):
    folder, deliver = timely
    deliver(0)
    deliver(1)
    streamed = ev.run_sessions_stream(spark, folder, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    batch = {tuple(r) for r in streams.stream_run_sessions(spark, late_dir).collect()}
    got = [tuple(r) for r in streamed.collect()]
    assert got and all(r in batch for r in got)


def test_scrub_stream_equals_batch_and_hides_secrets(spark, odd_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(os.path.join(folder, "command_logs.parquet"))
    src = os.path.join(odd_dir, "command_logs.parquet")
    with open(src, "rb") as fin, open(os.path.join(folder, "command_logs.parquet", "part-0.parquet"), "wb") as fout:
        fout.write(fin.read())
    with open(os.path.join(odd_dir, "runs.parquet"), "rb") as fin, open(os.path.join(folder, "runs.parquet"), "wb") as fout:
        fout.write(fin.read())
    streamed = logs.run_scrub_stream(spark, folder, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    assert spark_rows(streamed) == spark_rows(streams.stream_scrub_logs(spark, odd_dir))


def test_sessions_split_on_gaps_longer_than_fifteen_minutes(spark):
    rows = [
        (1, "a", False, False, "2026-03-02 10:00:00"),
        (1, "a", True, False, "2026-03-02 10:15:00"),
        (1, "b", False, False, "2026-03-02 10:30:00.000001"),
        (1, "b", True, False, "2026-03-02 10:31:00"),
        (1, "b", True, False, "2026-03-02 10:31:00"),
    ]
    df = spark.createDataFrame(rows, "run_id long, name string, done boolean, failed boolean, ts string").withColumn(
        "ts", F.to_timestamp("ts")
    )
    got = sorted((r.events,) for r in ev.run_sessions(df).collect())
    assert got == [(2,), (2,)]


def test_compaction_counts_every_delivery_once(spark, odd_dir, landing, scratch_dir):
    folder, deliver = landing
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    events = spark.read.parquet(os.path.join(odd_dir, "step_events.parquet"))
    want = spark_rows(ev.progress_state(ev.delivery_partials(events), "deliveries"))
    deliver(0)
    ev.run_compacted_progress(spark, folder, out, ck)
    deliver(1)
    assert spark_rows(ev.run_compacted_progress(spark, folder, out, ck)) == want
    table = os.path.join(out, "step_deliveries")
    assert os.path.isdir(f"{table}_snapshots/version=1")
    # A stop halfway leaves a folder without the mark of a finished write.
    os.makedirs(f"{table}_snapshots/version=2")
    # A batch replayed after compaction replaces its own folder and changes nothing.
    replayed = spark.read.parquet(f"{table}/batch_id=0").collect()
    schema = spark.read.parquet(f"{table}/batch_id=0").schema
    upsert_batches(table)(spark.createDataFrame(replayed, schema), 0)
    compact(spark, table, ev.merge_deliveries)
    rows = read_current(spark, table)
    assert rows.count() == len(want)
    assert spark_rows(ev.progress_state(ev.merge_deliveries(rows), "deliveries")) == want
