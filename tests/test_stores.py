"""Versioned stores, checkpoints and jobs far from the package's folder."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from migrawatch.operators import changelog, changes, sequences
from migrawatch.operators import runs as R
from migrawatch.plans import audit, runs
from migrawatch.session import complete_versions


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_only_complete_versions_count(spark, sf001, scratch_dir, scheme):
    store = scheme + scratch_dir
    first = runs.merge_latest_verdicts(spark, sf001, store).count()
    os.makedirs(os.path.join(scratch_dir, "latest_verdicts", "version=7"))
    assert runs.merge_latest_verdicts(spark, sf001, store).count() == first
    assert complete_versions(spark, f"{store}/latest_verdicts") == [0, 1]
    assert complete_versions(spark, f"{store}/nothing") == []


def test_second_incremental_audit_finds_nothing_changed(spark, sf001, scratch_dir):
    first = audit.run_incremental_audit(spark, sf001, scratch_dir)
    assert first.count() > 0
    manifest = spark.read.parquet(os.path.join(scratch_dir, "manifest", "version=0"))
    assert audit.changed_repos(spark, sf001, manifest).count() == 0
    assert audit.run_incremental_audit(spark, sf001, scratch_dir).count() == first.count()


def test_states_at_more_tags_than_a_driver_list_should_hold(spark):
    count = 100_500
    log = spark.range(1, count + 1).select(
        F.col("id").alias("seq"), F.concat(F.lit("r"), "id").alias("tag"), F.col("id").alias("account_id"),
        F.lit("INSERT").alias("op"), F.struct(F.lit("ACTIVE").alias("status"), F.lit(2).cast("long").alias("balance_cents")).alias("after"),
        F.lit(True).alias("applied"),
    )
    base = spark.createDataFrame([(-1, "CLOSED", 5)], "account_id long, status string, balance_cents long")
    found = changes.states_at_tags(base, log, "account_id")
    wrong = found.where("rows <> tag_seq + 1 OR active <> tag_seq OR balance_cents <> 2 * tag_seq + 5")
    assert found.count() == count and wrong.count() == 0


def test_ranks_do_not_need_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(5000).select((F.col("id") % 3).alias("k"), F.xxhash64("id").alias("v"))
        found = sequences.rank_by_sort(rows, ["k"], ["v"], "rank").toPandas()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert len(found) == 5000
    assert (found["rank"] == found.groupby("k")["v"].rank()).all()


def plan(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_outcomes_are_read_before_rows_are_shuffled(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    steps = R.all_steps(read("run_steps"), read("command_logs"))
    for frame in (R.run_verdicts(read("runs"), steps), R.step_summary(steps)):
        assert "first(trace" not in plan(frame)
    assert "first(content" not in plan(changelog.first_tag(read("repo_files").where("origin = 'tree'")))
