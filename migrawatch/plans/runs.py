"""Jobs over validation runs: outcomes, verdicts, summaries, secrets, reports.

Every function takes ``(spark, folder)`` and returns a lazy DataFrame; the
``write_*`` functions also store their output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.functions.text import scrub
from migrawatch.operators import quantiles
from migrawatch.operators import runs as R
from migrawatch.session import complete_versions, new_shared_folder
from migrawatch.sources.folders import write_files
from migrawatch.sources.tables import read_table
from migrawatch.streaming import events

LOG_HEADER = "#    step                 status   duration\n"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _steps(spark: SparkSession, folder: str) -> DataFrame:
    return R.all_steps(_t(spark, folder, "run_steps"), _t(spark, folder, "command_logs"))


def classify_step_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Status, error and HEAD line of each container command."""
    return R.classify_step_logs(_t(spark, folder, "command_logs")).select(
        "run_id", "seq", "name", "status", "error", "head_line"
    )


def reconcile_step_records(spark: SparkSession, folder: str) -> DataFrame:
    """Live step events against recorded results: lost events, lost records, contradictions."""
    live = events.step_progress(_t(spark, folder, "step_events"))
    return R.reconcile_step_records(live, _t(spark, folder, "run_steps"), _t(spark, folder, "command_logs"))


def run_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's status, failing step, exit code and workspace retention."""
    return R.run_verdicts(_t(spark, folder, "runs"), _steps(spark, folder))


def step_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's numbered steps with outcome and duration labels."""
    return R.step_summary(_steps(spark, folder))


def scrub_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every step error and trace with the run's secrets replaced."""
    return R.scrub_logs(_t(spark, folder, "run_steps"), _t(spark, folder, "command_logs"), _t(spark, folder, "runs"))


def secret_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Where each run's secrets appear unscrubbed, counted per source."""
    return R.secret_leak_audit(_t(spark, folder, "runs"), _t(spark, folder, "run_steps"), _t(spark, folder, "command_logs"))


def scrub_residue(spark: SparkSession, folder: str) -> DataFrame:
    """Step texts in which a secret is still visible after scrubbing."""
    return R.scrub_residue(scrub_logs(spark, folder), _t(spark, folder, "runs"))


def _verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return run_verdicts(spark, folder)


def write_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON report document per run, with its start date."""
    runs = _t(spark, folder, "runs")
    return R.run_report_documents(runs, _steps(spark, folder), R.run_verdicts(runs, _steps(spark, folder)))


def export_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Flat run report fields: status, timestamp, redacted URL, step count, wall time."""
    runs = _t(spark, folder, "runs")
    steps = _steps(spark, folder)
    return R.run_report_rows(runs, steps, R.run_verdicts(runs, steps))


def export_execution_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered, labelled steps with scrubbed errors for every known run."""
    return R.execution_log_rows(_t(spark, folder, "runs"), _steps(spark, folder)).drop("trace", "secrets")


def repo_latest_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's latest run, its verdict and how many runs it had."""
    return R.latest_verdicts(_t(spark, folder, "runs"), _verdicts(spark, folder))


def verdict_flips(spark: SparkSession, folder: str) -> DataFrame:
    """How often each repository's verdict changes between consecutive runs."""
    return R.verdict_flips(_t(spark, folder, "runs"), _verdicts(spark, folder))


def first_failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Steps at which runs fail first, with their share of failing runs."""
    return R.first_failure_causes(_verdicts(spark, folder))


def daily_fleet_health(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per UTC day by verdict, pass rate and median wall time."""
    runs = _t(spark, folder, "runs")
    rv = runs.join(_verdicts(spark, folder).select("run_id", "status"), "run_id", "left").select(
        F.to_date("started_at").alias("day"),
        "status",
        F.when(
            F.col("ended_at").isNotNull(),
            F.floor((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1000),
        ).cast("long").alias("wall_ms"),
    )
    counts = rv.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_if(F.col("status") == "PASSED").cast("long").alias("passed"),
        F.count_if(F.col("status") == "FAILED").cast("long").alias("failed"),
        F.count_if(F.col("status") == "USAGE_ERROR").cast("long").alias("usage_errors"),
        F.count_if(F.col("status") == "ABORTED").cast("long").alias("aborted"),
    )
    median = quantiles.value_at_rank(rv, ["day"], "wall_ms", 1, 2, "median_ms")
    return counts.join(median, "day", "left").select(
        "day", "runs", "passed", "failed", "usage_errors", "aborted",
        (F.col("passed") / F.col("runs")).alias("pass_rate"), "median_ms",
    )


def step_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per step name: executions, failures, failure rate and duration range."""
    return R.step_failure_rates(_steps(spark, folder))


def step_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per step name."""
    qs = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], 20000)
    return (
        _steps(spark, folder)
        .where(F.col("duration_ms").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).cast("long").alias("n"), qs.alias("q"))
        .select(
            "name", "n",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def _errors(spark: SparkSession, folder: str) -> DataFrame:
    return R.normalised_errors(_steps(spark, folder), _t(spark, folder, "runs"))


def error_message_census(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised, scrubbed step error messages with their counts."""
    return R.error_census(_errors(spark, folder))


def heavy_hitter_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error kinds that make up at least one percent of all step errors."""
    return R.heavy_hitters(_errors(spark, folder))


def write_run_report_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the run reports as JSON Lines in one folder per UTC start date.

    Only the days present in this run are replaced (dynamic partition
    overwrite), so a rerun replaces a day's folder and leaves others alone.
    """
    docs = write_run_reports(spark, folder)
    docs.select("date", F.col("document").alias("value")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("date").text(
        os.path.join(out_dir, "run_reports")
    )
    return docs


def execution_log_texts(spark: SparkSession, folder: str) -> DataFrame:
    """One text log per run: a numbered summary table, then each step's scrubbed trace."""
    rows = R.execution_log_rows(_t(spark, folder, "runs"), _steps(spark, folder))
    line = F.format_string(
        "%3d  %-20s %-8s %8s%s", F.col("number"), F.col("name"), F.col("label"),
        F.coalesce(F.col("duration_label"), F.lit("-")),
        F.when(F.col("error").isNotNull(), F.concat(F.lit("  "), F.col("error"))).otherwise(F.lit("")),
    )
    trace = scrub("trace", "secrets")
    per_step = rows.select(
        "run_id",
        F.struct(
            F.col("seq"), line.alias("line"),
            F.when(trace.isNotNull() & (trace != ""), F.concat(F.lit("--- "), F.col("name"), F.lit(" ---\n"), trace))
            .alias("trace"),
        ).alias("s"),
    )
    return per_step.groupBy("run_id").agg(F.array_sort(F.collect_list("s")).alias("steps")).select(
        "run_id",
        F.concat(
            F.lit(LOG_HEADER),
            F.array_join(F.transform("steps", lambda x: x["line"]), "\n"),
            F.lit("\n\n"),
            F.array_join(F.transform("steps", lambda x: x["trace"]), "\n"),
        ).alias("log"),
    )


def write_execution_logs(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Store every run's execution log as ``(run_id, log)`` rows; reruns replace them."""
    logs = execution_log_texts(spark, folder)
    logs.write.mode("overwrite").parquet(os.path.join(out_dir, "execution_logs"))
    return spark.read.parquet(os.path.join(out_dir, "execution_logs"))


def publish_run_folders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Give every run its own artifact folder and return the index of all folders.

    Folders lie in ``out_dir/runs``, named by start time and run id, so runs that
    start in the same second stay apart and publishing again replaces the files of
    a run. Each holds ``execution.log``, ``report.json`` and, if the checker wrote one,
    ``script-report/json/validation_report.json``. ``out_dir/index`` lists them with the
    folder name. Without ``out_dir``, a new folder next to the checkpoints is used.
    """
    out_dir = out_dir or new_shared_folder(spark, "run-folders")
    runs = _t(spark, folder, "runs")
    reports = _t(spark, folder, "raw_reports").select("run_id", "content").dropDuplicates(["run_id"])
    label = F.date_format("started_at", "yyyy-MM-dd_HH-mm-ss")
    named = runs.select("run_id", label.alias("label"), F.concat(label, F.lit("_run-"), "run_id").alias("folder"))
    logs = named.select("run_id").join(execution_log_texts(spark, folder), "run_id", "left")
    files = [
        ("execution.log", logs.select("run_id", F.coalesce("log", F.lit(LOG_HEADER)).alias("content"))),
        ("report.json", write_run_reports(spark, folder).select("run_id", F.col("document").alias("content"))),
        ("script-report/json/validation_report.json", reports),
    ]
    for name, texts in files:
        placed = texts.join(named, "run_id").select(F.concat_ws("/", "folder", F.lit(name)).alias("path"), "content")
        write_files(placed, f"{out_dir}/runs")
    index = (
        named.join(named.groupBy("label").agg(F.count("*").alias("same_label")), "label")
        .join(run_verdicts(spark, folder).select("run_id", "status"), "run_id")
        .join(reports.select("run_id", F.lit(True).alias("has_checker_report")), "run_id", "left")
        .fillna(False, ["has_checker_report"])
    )
    index.write.mode("overwrite").parquet(f"{out_dir}/index")
    return spark.read.parquet(f"{out_dir}/index").select("run_id", "label", "same_label", "status", "has_checker_report")


def merge_latest_verdicts(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Merge the latest run per repository into a versioned table keyed by ``repo_id``.

    A stored row is replaced only by a newer run (greater start, then run
    id); each merge writes a new ``version=N`` folder and leaves earlier
    ones intact.
    """
    fresh = repo_latest_verdict(spark, folder)
    root = os.path.join(store, "latest_verdicts")
    last = max(complete_versions(spark, root), default=None)
    nxt = 0 if last is None else last + 1
    merged = fresh
    if last is not None:
        previous = spark.read.parquet(os.path.join(root, f"version={last}")).select(*fresh.columns)
        both = previous.unionByName(fresh)
        merged = both.groupBy("repo_id").agg(
            F.max_by(F.struct(*[c for c in fresh.columns if c != "repo_id"]), F.struct("started_at", "run_id")).alias("r")
        ).select("repo_id", *[F.col(f"r.{c}").alias(c) for c in fresh.columns if c != "repo_id"])
    merged.write.mode("overwrite").parquet(os.path.join(root, f"version={nxt}"))
    return spark.read.parquet(os.path.join(root, f"version={nxt}"))
