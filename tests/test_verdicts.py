"""Step outcomes and run verdicts on hand-made runs."""

import datetime as dt

from migrawatch.operators import runs as R

T = dt.datetime(2026, 3, 2, 12, 0, 0)


def test_command_outcomes(spark):
    rows = [
        (1, 11, "migrate:sync", 0, False, 10, "ok\n  HEAD is now at abc123 msg  \nmore", T),
        (1, 13, "migrate:rollback", 1, False, 10, "x", T),
        (2, 11, "migrate:sync", 0, None, 10, "[INFO] BUILD FAILURE", T),
        (3, 11, "migrate:sync", None, True, 10, "x", T),
        (4, 11, "migrate:sync", None, False, 10, "x", T),
    ]
    logs = spark.createDataFrame(
        rows, "run_id long, seq int, name string, exit_code int, cancelled boolean, duration_ms long, trace string, ended_at timestamp"
    )
    got = {(r.run_id, r.seq): (r.status, r.error, r.head_line) for r in R.classify_step_logs(logs).collect()}
    assert got == {
        (1, 11): ("PASSED", None, "HEAD is now at abc123 msg"),
        (1, 13): ("FAILED", "maven container exited with code 1", None),
        (2, 11): ("FAILED", "BUILD FAILURE detected in Maven output", None),
        (3, 11): ("ABORTED", "context cancelled", None),
        (4, 11): ("FAILED", "maven container exited with code 1", None),
    }


def test_run_verdict_rules(spark):
    runs = spark.createDataFrame(
        [(1, 10, T, False), (2, 10, T, True), (3, 11, T, False), (4, 11, None, False), (5, 12, T, False), (6, 12, T, False)],
        "run_id long, repo_id long, ended_at timestamp, keep_workspace boolean",
    )
    steps = spark.createDataFrame(
        [
            (1, 0, "input-check", "PASSED"), (1, 14, "cleanup", "FAILED"),
            (2, 0, "input-check", "PASSED"), (2, 5, "overlay", "SKIPPED"),
            (3, 0, "input-check", "FAILED"), (3, 14, "cleanup", "PASSED"),
            (4, 0, "input-check", "PASSED"),
            (5, 0, "input-check", "PASSED"), (5, 11, "migrate:sync", "ABORTED"), (5, 12, "first-tag", "FAILED"),
        ],
        "run_id long, seq int, name string, status string",
    )
    got = {r.run_id: (r.status, r.failed_step, r.exit_code, r.retain_workspace, r.cleanup_failed)
           for r in R.run_verdicts(runs, steps).collect()}
    assert got == {
        1: ("PASSED", None, 0, False, True),
        2: ("PASSED", None, 0, True, None),
        3: ("USAGE_ERROR", "input-check", 2, True, False),
        4: ("ABORTED", None, 130, True, None),
        5: ("FAILED", "migrate:sync", 1, True, None),
        6: ("PASSED", None, 0, False, None),
    }
