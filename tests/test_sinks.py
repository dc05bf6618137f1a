"""Written reports and logs read back and carry no secret of their run."""

import json
import os

from migrawatch.functions.text import REDACTED
from migrawatch.plans import audit, dryrun, runs
from migrawatch.sources.tables import read_table


def _visible_secrets(spark, folder):
    """Secrets that cannot be part of the marker itself."""
    out = {}
    for r in read_table(spark, folder, "runs").collect():
        out[r.run_id] = [s for s in (r.secrets or []) if s and len(s) >= 4 and s not in REDACTED]
    return out


def test_run_reports_read_back_without_secrets(spark, sf001, scratch_dir):
    runs.write_run_report_files(spark, sf001, scratch_dir)
    written = spark.read.text(os.path.join(scratch_dir, "run_reports")).collect()
    secrets = _visible_secrets(spark, sf001)
    assert len(written) == read_table(spark, sf001, "runs").count()
    for row in written:
        doc = json.loads(row.value)
        assert set(doc) >= {"status", "timestamp", "repo_url", "base_branch", "steps", "total_duration_ms"}
    docs = runs.write_run_reports(spark, sf001).collect()
    for d in docs:
        assert not any(s in d.document for s in secrets.get(d.run_id, []))
    again = runs.write_run_report_files(spark, sf001, scratch_dir)
    assert again.count() == len(written)
    assert len(spark.read.text(os.path.join(scratch_dir, "run_reports")).collect()) == len(written)


def test_execution_logs_have_no_secrets(spark, sf001, scratch_dir):
    logs = runs.write_execution_logs(spark, sf001, scratch_dir).collect()
    secrets = _visible_secrets(spark, sf001)
    assert logs
    for r in logs:
        assert r.log.startswith("#")
        assert not any(s in r.log for s in secrets.get(r.run_id, []))


def test_latest_verdict_merge_keeps_newest(spark, sf001, scratch_dir):
    first = runs.merge_latest_verdicts(spark, sf001, scratch_dir).collect()
    second = runs.merge_latest_verdicts(spark, sf001, scratch_dir).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert len({r.repo_id for r in second}) == len(second)


def test_audit_rerun_replaces(spark, sf001, scratch_dir):
    once = audit.run_audit(spark, sf001, scratch_dir).count()
    twice = audit.run_audit(spark, sf001, scratch_dir).count()
    assert once == twice == read_table(spark, sf001, "repos").count()


def test_incremental_audit_store_versions(spark, sf001, scratch_dir):
    v0 = audit.run_incremental_audit(spark, sf001, scratch_dir)
    expected = audit.incremental_fleet_audit(spark, sf001)
    assert sorted(map(tuple, v0.collect())) == sorted(map(tuple, expected.collect()))
    v1 = audit.run_incremental_audit(spark, sf001, scratch_dir)
    assert v1.count() == v0.count()
    assert os.path.isdir(os.path.join(scratch_dir, "manifest", "version=1"))


def test_dry_run_outputs_are_written(spark, sf001, scratch_dir):
    dryrun.run_dry_run(spark, sf001, scratch_dir)
    for name in ["applied", "conflicts", "undo_log", "rolled_back", "differences"]:
        assert os.path.isdir(os.path.join(scratch_dir, name))
