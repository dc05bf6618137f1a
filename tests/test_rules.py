"""Lint rules, scores and checker-report parsing on small hand-made inputs."""

import json

import pytest

from migrawatch.operators import lint
from migrawatch.operators.changes import hot_keys

BAD_TABLE = """CREATE TABLE bad_table (
    id integer,
    Name varchar(50),
    description text
);
"""

GOOD_TABLE = """-- create table lower-case words in a comment do not count
CREATE TABLE TA_ACCOUNT (
    ID INTEGER NOT NULL,
    NOTE VARCHAR(20) DEFAULT 'create table inside a literal',
    CREATED_AT TIMESTAMP, CREATED_BY VARCHAR(30), UPDATED_AT TIMESTAMP
) TABLESPACE TS_DATA;
ALTER TABLE app.TA_ACCOUNT ADD CONSTRAINT PK_TA PRIMARY KEY (ID);
"""


def _files(spark, rows):
    return spark.createDataFrame(rows, "repo_id long, path string, content string")


def test_bad_table_gives_eight_violations(spark):
    scripts = _files(spark, [(1, "src/main/resources/SQLInput/N0001_DDL_TBL_BAD.sql", BAD_TABLE)])
    checks = lint.lint(lint.scanned(lint.lint_inputs(scripts))).collect()
    violated = [r for r in checks if not r.passed]
    assert len(violated) == 8
    sev = sorted(r.severity for r in violated)
    assert sev.count("blocker") == 3 and sev.count("critical") == 1 and sev.count("minor") == 4
    cols = sorted(r.col for r in violated if r.rule_id == "keyword_case")
    assert cols == [5, 8, 10, 17]
    scores = lint.rule_scores(lint.lint_inputs(scripts), lint.lint(lint.scanned(lint.lint_inputs(scripts))))
    repo = [r for r in scores.collect() if r.level == "repo"][0]
    assert repo.status == "FAIL" and repo.score == 0.0 and repo.evaluated == 8


def test_good_table_passes_and_masks_comments_and_literals(spark):
    scripts = _files(spark, [(1, "src/main/resources/SQLInput/N0002_TA_ACCOUNT.sql", GOOD_TABLE)])
    checks = lint.lint(lint.scanned(lint.lint_inputs(scripts))).collect()
    assert all(r.passed for r in checks), [r for r in checks if not r.passed]
    assert sorted(r.rule_id for r in checks) == sorted(r[0] for r in lint.RULES)


def test_primary_key_from_another_forward_script_counts_but_not_from_rollback(spark):
    create = "CREATE TABLE TA_X (CREATED_AT DATE, CREATED_BY TEXT, UPDATED_AT DATE) TABLESPACE T;"
    rows = [
        (1, "src/main/resources/SQLInput/N0001_TA_X.sql", create),
        (1, "src/main/resources/SQLInput/N0002_PK_X.sql", "ALTER TABLE ta_x ADD PRIMARY KEY (a);"),
        (2, "src/main/resources/SQLInput/N0001_TA_X.sql", create),
        (2, "src/main/resources/SQLInput/N0002_PK_X_RB.sql", "ALTER TABLE TA_X ADD PRIMARY KEY (a);"),
    ]
    checks = lint.lint(lint.scanned(lint.lint_inputs(_files(spark, rows)))).where("rule_id = 'primary_key'")
    got = {r.repo_id: r.passed for r in checks.collect()}
    assert got == {1: True, 2: False}


def test_files_without_checks_are_info_and_repo_passes(spark):
    scripts = _files(spark, [(7, "src/main/resources/SQLInput/N0001_DML_X.sql", "INSERT INTO t VALUES (1);")])
    inputs = lint.lint_inputs(scripts)
    scores = {r.level: r for r in lint.rule_scores(inputs, lint.lint(lint.scanned(inputs))).collect()}
    assert scores["file"].status == "INFO" and scores["file"].score == 0.0
    assert scores["repo"].status == "PASS" and scores["repo"].score == 100.0


def test_hot_keys_rank_each_release(spark):
    rows = [("r1", 5, "UPDATE", True), ("r1", 5, "INSERT", False), ("r1", 3, "UPDATE", False), ("r1", 2, "DELETE", False),
            (None, 9, "UPDATE", False)]
    log = spark.createDataFrame(rows, "tag string, account_id long, op string, conflict boolean")
    found = [tuple(r) for r in hot_keys(log, "account_id", 2).orderBy("tag", "rank").collect()]
    assert found == [(None, 1, 9, 1, 1, 0, 0.0), ("r1", 1, 5, 2, 1, 1, 0.5), ("r1", 2, 2, 1, 0, 0, 0.0)]
