"""Physical plans: built-in jobs stay in the JVM, scans are pruned, windows are keyed."""

import re

import pytest

from migrawatch.plans import dryrun, lineage, repository, runs, streams

JVM_ONLY = [
    (repository, "scan_scripts"), (repository, "first_schema"), (repository, "grant_roles"),
    (repository, "required_roles"), (repository, "read_config"), (repository, "classify_engine"),
    (repository, "duplicate_config_keys"), (repository, "check_layout"), (repository, "pending_inputs"),
    (repository, "overlay_scripts"), (repository, "pending_tree_diff"), (repository, "ingest_repo_trees"),
    (repository, "pair_rollbacks"), (repository, "script_sequence_gaps"), (repository, "duplicate_scripts"),
    (repository, "patch_build_files"), (repository, "near_duplicate_scripts"),
    (runs, "classify_step_logs"), (runs, "run_verdicts"), (runs, "step_summary"), (runs, "scrub_logs"),
    (runs, "secret_leak_audit"), (runs, "write_run_reports"), (runs, "verdict_flips"), (runs, "daily_fleet_health"),
    (runs, "error_message_census"), (dryrun, "apply_changes"), (dryrun, "undo_log_check"),
    (dryrun, "row_version_history"), (dryrun, "verify_roundtrip"), (streams, "step_progress"),
    (streams, "stream_run_verdicts"), (streams, "stream_failure_windows"), (streams, "stream_run_sessions"),
    (streams, "stream_scrub_logs"),
]

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, name", JVM_ONLY, ids=[n for _, n in JVM_ONLY])
def test_built_in_jobs_have_no_python_in_the_plan(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert not PYTHON_NODES.search(plan), name


@pytest.mark.parametrize("module, name", JVM_ONLY, ids=[n for _, n in JVM_ONLY])
def test_windows_are_partitioned(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), f"{name}: a window without a partition key"


def test_layout_check_reads_no_file_bodies(spark, sf001):
    plan = _plan(repository.check_layout(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("content" not in s for s in schemas)
    assert "EqualTo(origin,tree)" in plan


def test_history_jobs_read_only_graph_columns(spark, sf001):
    plan = _plan(lineage.commit_ancestry_depth(spark, sf001))
    assert "committed_at" not in "".join(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
