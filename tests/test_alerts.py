"""Overdue alerts: raised while a step runs, closed or withdrawn later, the same after a restart."""

import os
from datetime import datetime, timedelta

import pandas as pd

from migrawatch.sources.tables import SCHEMAS, read_table
from migrawatch.streaming import alerts

from compare import spark_rows

START = datetime(2026, 5, 1, 12)


def deliver(spark, folder, number, events):
    """Add one file of made-up events, given as (step, done, failed, seconds)."""
    rows = [(1, name, done, failed, START + timedelta(seconds=at)) for name, done, failed, at in events]
    spark.createDataFrame(rows, SCHEMAS["step_events"]).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "step_events.parquet")
    )


def test_alerts_follow_the_events(spark, scratch_dir):
    run = lambda: {
        r.name: (r.ended_at and (r.ended_at - START).seconds, r.failed)
        for r in alerts.run_overdue_alerts(spark, scratch_dir, f"{scratch_dir}/out", f"{scratch_dir}/progress").collect()
    }
    deliver(spark, scratch_dir, 0, [("a", False, False, 0), ("b", False, False, 10), ("exact", False, False, 20)])
    assert run() == {}
    deliver(spark, scratch_dir, 1, [("c", False, False, 80)])
    assert run() == {"a": (None, None), "b": (None, None)}
    # The end of b arrives late and shows that it was in time; a fails after its limit.
    deliver(spark, scratch_dir, 2, [("b", True, False, 30), ("exact", True, False, 80), ("a", True, True, 90)])
    assert run() == {"a": (90, True)}
    deliver(spark, scratch_dir, 3, [("a", True, True, 90), ("d", True, False, 95)])
    assert run() == {"a": (90, True)}
    log = spark.read.parquet(f"{scratch_dir}/out/alerts").collect()
    assert sorted((r.name, r.withdrawn) for r in log) == [("a", False), ("a", False), ("b", False), ("b", True)]
    # A day later the ended steps are forgotten and their alerts stay.
    deliver(spark, scratch_dir, 4, [("e", False, False, 86_400)])
    assert run() == {"a": (90, True), "c": (None, None)}
    newest = max(os.listdir(f"{scratch_dir}/out/state"), key=lambda x: int(x.split("=")[1]))
    assert {r.name for r in spark.read.parquet(f"{scratch_dir}/out/state/{newest}").collect()} == {"c", "e"}


def test_many_batches_and_a_restart_give_the_batch_result(spark, sf001, scratch_dir):
    events = pd.read_parquet(os.path.join(sf001, "step_events.parquet"))
    source = os.path.join(scratch_dir, "step_events.parquet")
    os.makedirs(source)
    size = len(events) // 5 + 1
    for number in range(5):
        part = events.iloc[number * size : (number + 1) * size]
        part.to_parquet(os.path.join(source, f"part-{number}.parquet"), coerce_timestamps="us")
        if number in (2, 4):
            found = alerts.run_overdue_alerts(
                spark, scratch_dir, f"{scratch_dir}/out", f"{scratch_dir}/progress", files_per_trigger=1
            )
    assert spark_rows(found) == spark_rows(alerts.overdue_steps(read_table(spark, sf001, "step_events")))
