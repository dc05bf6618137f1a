"""Validation runs: step outcomes, verdicts, summaries, reports and scrubbing.

Inputs are the ``runs``, ``run_steps`` and ``command_logs`` tables. A run has
a bounded number of steps, so per-run windows and per-run collections are
bounded by the step count, never by the data size. Secrets travel as a
column of the ``runs`` table and never appear in a plan as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from migrawatch.functions.text import count_occurrences, redact_credentials, scrub, trim_ws
from migrawatch.operators.sequences import last_before

STEP_COLUMNS = ["run_id", "seq", "name", "status", "duration_ms", "error", "trace"]

EXIT_CODES = {"PASSED": 0, "FAILED": 1, "ABORTED": 130}
USAGE_STEP = "input-check"
CLEANUP_STEP = "cleanup"

_HEAD = r"(?md)^[\t\x0B\f\r \p{Z}\x{85}]*(HEAD is now at [^\n]*)"


def classify_step_logs(command_logs: DataFrame) -> DataFrame:
    """Status, error and checkout HEAD line of each container command.

    ``run_id, seq, name, status, error, head_line, duration_ms, trace,
    exit_code``; one row per distinct ``(run_id, seq)``. Outputs are read
    before repeated rows are dropped, so jobs that need only the outcome never
    shuffle a trace.
    """
    code = F.coalesce(F.col("exit_code"), F.lit(1))
    cancelled = F.coalesce(F.col("cancelled"), F.lit(False))
    failure = F.col("trace").contains("BUILD FAILURE")
    status = (
        F.when(cancelled, "ABORTED")
        .when(code != 0, "FAILED")
        .when(failure, "FAILED")
        .otherwise("PASSED")
    )
    error = (
        F.when(cancelled, F.lit("context cancelled"))
        .when(code != 0, F.concat(F.lit("maven container exited with code "), code.cast("string")))
        .when(failure, F.lit("BUILD FAILURE detected in Maven output"))
    )
    head = F.regexp_extract(F.col("trace"), _HEAD, 1)
    head_line = F.when(head != "", trim_ws(head))
    return command_logs.select(
        "run_id", "seq", "name", status.alias("status"), error.alias("error"),
        head_line.alias("head_line"), "duration_ms", "trace", "exit_code",
    ).dropDuplicates(["run_id", "seq"])


def reconcile_step_records(live: DataFrame, run_steps: DataFrame, command_logs: DataFrame) -> DataFrame:
    """Compare live step states with recorded results: ``run_id, name, live, recorded, outcome``.

    ``live`` has ``run_id, name, state``. A step fails on record when any of its
    rows failed or was aborted; cleanup fails unless it passed.
    """
    records = run_steps.select("run_id", "name", "status").unionByName(
        classify_step_logs(command_logs).select("run_id", "name", "status")
    )
    bad = F.when(F.col("name") == CLEANUP_STEP, ~F.col("status").eqNullSafe("PASSED")).otherwise(
        F.coalesce(F.col("status").isin("FAILED", "ABORTED"), F.lit(False))
    )
    recorded = records.groupBy("run_id", "name").agg(F.when(F.bool_or(bad), "FAILED").otherwise("OK").alias("recorded"))
    outcome = (
        F.when(F.col("recorded").isNull(), "NO_RECORD")
        .when(F.col("live").isNull(), "NO_EVENTS")
        .when(F.col("live") == "RUNNING", "UNFINISHED")
        .when(F.col("live") == F.col("recorded"), "MATCH")
        .otherwise("CONTRADICTION")
    )
    return live.select("run_id", "name", F.col("state").alias("live")).join(
        recorded, ["run_id", "name"], "full_outer"
    ).select("run_id", "name", "live", "recorded", outcome.alias("outcome"))


def all_steps(run_steps: DataFrame, command_logs: DataFrame) -> DataFrame:
    """Every distinct step of every run, command steps classified."""
    plain = run_steps.dropDuplicates(["run_id", "seq"]).select(*STEP_COLUMNS)
    commands = classify_step_logs(command_logs).select(*STEP_COLUMNS)
    return plain.unionByName(commands).dropDuplicates(["run_id", "seq"])


def run_verdicts(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Cut each run at its first failing step; status, exit code, retention."""
    failing = F.col("status").isin("FAILED", "ABORTED") & (F.col("name") != CLEANUP_STEP)
    per_run = steps.groupBy("run_id").agg(
        F.min_by(F.col("name"), F.when(failing, F.col("seq"))).alias("failed_step"),
        F.bool_or(F.when(F.col("name") == CLEANUP_STEP, F.col("status") == "FAILED")).alias("cleanup_failed"),
    )
    joined = runs.select("run_id", "repo_id", "ended_at", "keep_workspace").join(per_run, "run_id", "left")
    fs = F.col("failed_step")
    status = (
        F.when(fs == USAGE_STEP, "USAGE_ERROR")
        .when(fs.isNotNull(), "FAILED")
        .when(F.col("ended_at").isNull(), "ABORTED")
        .otherwise("PASSED")
    )
    exit_code = F.coalesce(
        *[F.when(F.col("status") == s, F.lit(c)) for s, c in EXIT_CODES.items()], F.lit(2)
    ).cast("int")
    return (
        joined.select("run_id", "repo_id", status.alias("status"), "failed_step", "keep_workspace", "cleanup_failed")
        .select(
            "run_id", "repo_id", "status", "failed_step", exit_code.alias("exit_code"),
            (~((F.col("status") == "PASSED") & ~F.coalesce(F.col("keep_workspace"), F.lit(False)))).alias(
                "retain_workspace"
            ),
            "cleanup_failed",
        )
    )


def duration_label(ms: Column) -> Column:
    """``16ms``, ``26s``, ``1m 12s`` or ``2m``, truncated; null stays null."""
    m = ms.cast("long")
    minutes = ((m - m % 60000) / 60000).cast("long")
    seconds = (((m - m % 1000) / 1000) % 60).cast("long")
    return (
        F.when(m.isNull(), F.lit(None))
        .when(m < 1000, F.concat(m.cast("string"), F.lit("ms")))
        .when(m < 60000, F.concat(((m - m % 1000) / 1000).cast("long").cast("string"), F.lit("s")))
        .when(seconds == 0, F.concat(minutes.cast("string"), F.lit("m")))
        .otherwise(F.concat(minutes.cast("string"), F.lit("m "), seconds.cast("string"), F.lit("s")))
    )


def status_label(status: Column) -> Column:
    return F.when(status == "PASSED", "OK").otherwise(status)


def step_summary(steps: DataFrame) -> DataFrame:
    """Numbered steps with outcome and duration labels."""
    number = F.row_number().over(Window.partitionBy("run_id").orderBy("seq"))
    return steps.select(
        "run_id", "seq", number.cast("int").alias("number"), "name",
        status_label(F.col("status")).alias("label"), duration_label(F.col("duration_ms")).alias("duration_label"),
    )


def with_secrets(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach each run's ordered secret list (null for runs not in ``runs``)."""
    return df.join(runs.select("run_id", "secrets"), "run_id", "left")


def scrub_logs(run_steps: DataFrame, command_logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Every step's error and trace with the run's secrets replaced."""
    plain = run_steps.dropDuplicates(["run_id", "seq"]).select("run_id", "seq", "name", "error", "trace")
    commands = (
        command_logs.dropDuplicates(["run_id", "seq"])
        .select("run_id", "seq", "name", F.lit(None).cast("string").alias("error"), "trace")
    )
    texts = with_secrets(plain.unionByName(commands).dropDuplicates(["run_id", "seq"]), runs)
    return texts.select(
        "run_id", "seq", "name", scrub("error", "secrets").alias("error"), scrub("trace", "secrets").alias("trace")
    )


def _texts_by_source(runs: DataFrame, run_steps: DataFrame, command_logs: DataFrame) -> DataFrame:
    steps = run_steps.dropDuplicates(["run_id", "seq"])
    logs = command_logs.dropDuplicates(["run_id", "seq"])
    return (
        runs.select("run_id", F.lit("runs.repo_url").alias("source"), F.col("repo_url").alias("text"))
        .unionByName(steps.select("run_id", F.lit("run_steps.error").alias("source"), F.col("error").alias("text")))
        .unionByName(steps.select("run_id", F.lit("run_steps.trace").alias("source"), F.col("trace").alias("text")))
        .unionByName(logs.select("run_id", F.lit("command_logs.trace").alias("source"), F.col("trace").alias("text")))
    )


def secret_leak_audit(runs: DataFrame, run_steps: DataFrame, command_logs: DataFrame) -> DataFrame:
    """Where each secret of a run occurs unscrubbed, counted, never shown.

    Every text is scanned once for the whole ordered secret list of its run,
    so a large trace is never copied per secret.
    """
    texts = _texts_by_source(runs, run_steps, command_logs).join(
        runs.select("run_id", "secrets"), "run_id", "inner"
    )
    counts = texts.select(
        "run_id",
        "source",
        F.posexplode(
            F.transform(
                "secrets",
                lambda s: F.when((s.isNull()) | (s == ""), F.lit(0).cast("long")).otherwise(count_occurrences("text", s)),
            )
        ).alias("pos", "n"),
    )
    return (
        counts.groupBy("run_id", (F.col("pos") + 1).cast("int").alias("ord"), "source")
        .agg(F.sum("n").cast("long").alias("occurrences"))
        .where(F.col("occurrences") > 0)
    )


def scrub_residue(scrubbed: DataFrame, runs: DataFrame) -> DataFrame:
    """Scrubbed step texts in which a secret of the run is still visible."""
    texts = (
        scrubbed.select("run_id", "seq", F.lit("error").alias("column"), F.col("error").alias("text"))
        .unionByName(scrubbed.select("run_id", "seq", F.lit("trace").alias("column"), F.col("trace").alias("text")))
        .join(runs.select("run_id", "secrets"), "run_id", "inner")
    )
    residue = F.aggregate(
        "secrets",
        F.lit(0).cast("long"),
        lambda acc, s: acc + F.when(s.isNull() | (s == ""), F.lit(0).cast("long")).otherwise(count_occurrences("text", s)),
    )
    return texts.select("run_id", "seq", "column", residue.alias("residue")).where(F.col("residue") > 0)


def display_url(url: Column, secrets: Column) -> Column:
    """The recorded URL with credentials redacted and then secrets scrubbed."""
    return scrub(redact_credentials(url), secrets)


def run_report_documents(runs: DataFrame, steps: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One JSON report per run, as the report writer renders it.

    ``run_id, date, document``. Steps are nested in seq order; empty error
    and trace are left out; texts are scrubbed of the run's secrets.
    """
    nested = (
        with_secrets(steps, runs)
        .select(
            "run_id",
            F.struct(
                F.col("seq"),
                F.col("name"),
                F.col("status"),
                F.coalesce(F.col("duration_ms"), F.lit(0)).cast("long").alias("duration_ms"),
                F.nullif(scrub("error", "secrets"), F.lit("")).alias("error"),
                F.nullif(scrub("trace", "secrets"), F.lit("")).alias("trace"),
            ).alias("step"),
        )
        .groupBy("run_id")
        .agg(F.array_sort(F.collect_list("step")).alias("steps"))
    )
    base = runs.join(verdicts.select("run_id", "status"), "run_id", "left").join(nested, "run_id", "left")
    empty = F.array().cast(nested.schema["steps"].dataType)
    steps_out = F.transform(
        F.coalesce(F.col("steps"), empty),
        lambda s: F.struct(
            s["name"].alias("name"), s["status"].alias("status"), s["duration_ms"].alias("duration_ms"),
            s["error"].alias("error"), s["trace"].alias("trace"),
        ),
    )
    total = F.when(
        F.col("ended_at").isNotNull(),
        F.floor((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1000),
    ).otherwise(F.lit(0)).cast("long")
    doc = F.to_json(
        F.struct(
            F.col("status"),
            F.date_format("started_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
            display_url(F.col("repo_url"), F.col("secrets")).alias("repo_url"),
            F.coalesce(F.col("base_branch"), F.lit("")).alias("base_branch"),
            steps_out.alias("steps"),
            total.alias("total_duration_ms"),
        )
    )
    return base.select("run_id", F.to_date("started_at").alias("date"), doc.alias("document"))


def run_report_rows(runs: DataFrame, steps: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Flat per-run report fields: status, timestamp, URL, step count, wall time."""
    counts = steps.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("step_count"))
    base = runs.join(verdicts.select("run_id", "status"), "run_id", "left").join(counts, "run_id", "left")
    total = F.when(
        F.col("ended_at").isNotNull(),
        F.floor((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1000),
    ).cast("long")
    return base.select(
        "run_id",
        "status",
        F.date_format("started_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
        display_url(F.col("repo_url"), F.col("secrets")).alias("repo_url"),
        "base_branch",
        F.coalesce(F.col("step_count"), F.lit(0)).cast("int").alias("step_count"),
        total.alias("total_duration_ms"),
    )


def execution_log_rows(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Numbered, labelled steps with scrubbed errors, for runs in ``runs``."""
    known = steps.join(runs.select("run_id", "secrets"), "run_id", "inner")
    number = F.row_number().over(Window.partitionBy("run_id").orderBy("seq"))
    return known.select(
        "run_id", "seq", number.cast("int").alias("number"), "name",
        status_label(F.col("status")).alias("label"),
        duration_label(F.col("duration_ms")).alias("duration_label"),
        F.nullif(scrub("error", "secrets"), F.lit("")).alias("error"),
        "trace", "secrets",
    )


def latest_verdicts(runs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each repo's latest run (greatest start, then run id), its status, run count."""
    rv = runs.select("run_id", "repo_id", "started_at").join(verdicts.select("run_id", "status"), "run_id")
    return rv.groupBy("repo_id").agg(
        F.max_by(F.struct("run_id", "started_at", "status"), F.struct("started_at", "run_id")).alias("_l"),
        F.count(F.lit(1)).alias("runs"),
    ).select(
        "repo_id", F.col("_l.run_id").alias("run_id"), F.col("_l.started_at").alias("started_at"),
        F.col("_l.status").alias("status"), F.col("runs").cast("long"),
    )


def verdict_flips(runs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """How often each repo's verdict changes from one run to the next.

    The previous verdict comes from the skew-safe ordered scan, so a repo
    with a huge run history is split across tasks.
    """
    rv = runs.select("run_id", "repo_id", "started_at").join(verdicts.select("run_id", "status"), "run_id")
    prev = last_before(rv, ["repo_id"], ["started_at", "run_id"], F.col("status"), "_prev", bucket_width=86_400_000_000)
    return prev.groupBy("repo_id").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("status"))).cast("long").alias("flips"),
        F.count_if(F.col("status") == "PASSED").cast("long").alias("passed"),
        F.count_if(F.col("status") == "FAILED").cast("long").alias("failed"),
        F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
    )


def first_failure_causes(verdicts: DataFrame) -> DataFrame:
    failing = verdicts.where(F.col("failed_step").isNotNull())
    per = failing.groupBy("failed_step").agg(
        F.count(F.lit(1)).alias("runs"), F.countDistinct("repo_id").alias("repos")
    )
    total = failing.count()
    return per.select(
        "failed_step", F.col("runs").cast("long"), (F.col("runs") / F.lit(max(total, 1))).alias("share"),
        F.col("repos").cast("long"),
    )


def step_failure_rates(steps: DataFrame) -> DataFrame:
    failed = F.col("status").isin("FAILED", "ABORTED")
    return steps.groupBy("name").agg(
        F.count(F.lit(1)).cast("long").alias("executions"),
        F.count_if(failed).cast("long").alias("failures"),
        (F.count_if(failed) / F.count(F.lit(1))).alias("failure_rate"),
        F.min("duration_ms").alias("min_ms"),
        F.max("duration_ms").alias("max_ms"),
        F.avg("duration_ms").alias("mean_ms"),
    )


def normalised_errors(steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Non-empty step errors, scrubbed, digits as ``#`` and spaces collapsed."""
    errs = with_secrets(
        steps.where(F.col("error").isNotNull() & (F.col("error") != "")).select("run_id", "seq", "name", "error"),
        runs,
    )
    msg = scrub("error", "secrets")
    msg = F.regexp_replace(msg, "[0-9]+", "#")
    msg = F.regexp_replace(msg, r"[\s\p{Z}\x{85}]+", " ")
    msg = trim_ws(msg)
    return errs.select("run_id", "seq", "name", msg.alias("message"))


def error_census(errors: DataFrame) -> DataFrame:
    return errors.groupBy("message").agg(
        F.count(F.lit(1)).cast("long").alias("occurrences"),
        F.countDistinct("run_id").cast("long").alias("runs"),
        F.array_join(F.array_sort(F.collect_set("name")), ",").alias("steps"),
    )


def heavy_hitters(errors: DataFrame, share: float = 0.01) -> DataFrame:
    """Messages making up at least ``share`` of all errors, with exact counts."""
    per = errors.groupBy("message").agg(F.count(F.lit(1)).alias("occurrences"))
    total = errors.count()
    return (
        per.where(F.col("occurrences") >= F.lit(share * total))
        .select("message", F.col("occurrences").cast("long"))
    )
