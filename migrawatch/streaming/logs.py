"""Scrub container command output as it arrives.

The stream of command logs is joined with the static ``runs`` table for the
secret lists, scrubbed before anything is written, deduplicated inside each
micro-batch and upserted by ``(run_id, seq)``; a restart resumes from the
checkpoint and a replayed batch rewrites its own folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from migrawatch.functions.text import scrub
from migrawatch.sources.tables import read_table
from migrawatch.streaming.events import read_stream
from migrawatch.streaming.sink import latest_per_key, read_current, upsert_batches

KEYS = ["run_id", "seq"]


def scrub_command_logs(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, seq, name, exit_code, trace`` with the run's secrets removed."""
    joined = logs.join(runs.select("run_id", "secrets"), "run_id", "left")
    return joined.select("run_id", "seq", "name", "exit_code", scrub("trace", "secrets").alias("trace"))


def scrubbed_logs(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Batch form: one scrubbed row per distinct ``(run_id, seq)``."""
    return scrub_command_logs(logs.dropDuplicates(KEYS), runs)


def run_scrub_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Stream command logs through the scrubber into a table keyed by ``(run_id, seq)``."""
    runs = read_table(spark, folder, "runs")
    logs = read_stream(spark, folder, "command_logs", files_per_trigger)
    table = os.path.join(out_dir, "scrubbed_logs")

    write = upsert_batches(table)

    def each(batch: DataFrame, batch_id: int) -> None:
        write(scrub_command_logs(batch.dropDuplicates(KEYS), runs), batch_id)

    q = logs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each).trigger(availableNow=True).start()
    q.awaitTermination()
    return latest_per_key(read_current(spark, table), KEYS).select("run_id", "seq", "name", "exit_code", "trace")
