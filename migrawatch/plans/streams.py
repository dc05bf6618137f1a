"""Final states of the streaming jobs, computed over the stored tables.

Each function gives exactly what the matching stream in
:mod:`migrawatch.streaming` converges to once it has read every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from migrawatch.session import new_shared_folder
from migrawatch.sources.tables import read_table
from migrawatch.streaming import alerts
from migrawatch.streaming import events as ev
from migrawatch.streaming import logs


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "step_events")


def step_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every run step from the event stream."""
    return ev.step_progress(_events(spark, folder))


def stream_run_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's live verdict from its step events."""
    return ev.run_verdicts(_events(spark, folder))


def stream_failure_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Step failures per name in ten-minute event-time windows."""
    return ev.failure_windows(_events(spark, folder))


def stalled_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Steps that started but never finished."""
    return ev.stalled_steps(_events(spark, folder))


def dedupe_step_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every step event once."""
    return ev.dedupe_events(_events(spark, folder))


def stream_run_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions of each run separated by quiet gaps."""
    return ev.run_sessions(_events(spark, folder))


def late_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How late events arrive relative to the stream's progress, per hour."""
    return ev.late_events(ev.with_arrival_position(_events(spark, folder)))


def stream_scrub_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every command log once, scrubbed of its run's secrets."""
    return logs.scrubbed_logs(read_table(spark, folder, "command_logs"), read_table(spark, folder, "runs"))


def alert_overdue_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Steps that ran, or still run, longer than their limit, from a stream over all events so far."""
    out_dir = new_shared_folder(spark, "overdue-steps")
    return alerts.run_overdue_alerts(spark, folder, out_dir, f"{out_dir}/progress")
