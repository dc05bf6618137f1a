"""Schema and rule catalogs on made-up scripts and rule sets."""

import pytest

from migrawatch.functions.paths import INPUT_DIR, RULESET_FILE
from migrawatch.operators import objects
from migrawatch.sources import rulesets

SCRIPT = """
-- CREATE TABLE commented (x int);
create table If Not Exists App."Order Lines" (
    ID bigint NOT NULL, "Full, Name"  varchar( 40 )  default 'a, b',
    amount NUMERIC(10,2) CHECK (amount > (0)), tags text[], stamp timestamp with
      time zone, untyped, nothing NOT NULL,
    CONSTRAINT pk PRIMARY KEY (id), unique(amount), "check" int
);
CREATE TABLE copy AS SELECT 1; CREATE TABLE broken (a int; CREATE TABLE t2(a int)
"""


def test_columns_of_nested_lists():
    table = "app.Order Lines"
    assert objects.created_columns(SCRIPT) == [
        (table, "id", "BIGINT"),
        (table, "Full, Name", "VARCHAR( 40 )"),
        (table, "amount", "NUMERIC(10,2)"),
        (table, "tags", "TEXT[]"),
        (table, "stamp", "TIMESTAMP WITH TIME ZONE"),
        (table, "check", "INT"),
        ("t2", "a", "INT"),
    ]


def test_schema_catalog_counts_distinct_forward_scripts(spark):
    create = "CREATE TABLE t (a int)"
    rows = [
        (1, INPUT_DIR + "a.sql", create), (1, INPUT_DIR + "a.sql", create), (1, INPUT_DIR + "x/b.SQL", create.lower()),
        (1, INPUT_DIR + "a_RB.sql", create), (1, "other/c.sql", create), (1, INPUT_DIR + "d.sql", None),
        (2, INPUT_DIR + "a.sql", "CREATE TABLE t (a text)"),
    ]
    found = objects.schema_catalog(spark.createDataFrame(rows, "repo_id long, path string, content string"))
    assert sorted(map(tuple, found.collect())) == [(1, "t", "a", "INT", 2), (2, "t", "a", "TEXT", 1)]


@pytest.mark.parametrize("text", [None, "", "rules: [", "rules: 5", "- id: R1", "rules:\n\t- id: R1", "x: 2026-99-99\nrules: [{id: a}]"])
def test_malformed_rule_sets_list_nothing(text):
    assert rulesets.rules_of(text) == []


def test_rule_catalog(spark):
    first = "rules:\n- {id: R1, severity: Major}\n- {id: R1, severity: major}\n- {severity: minor}\n- {id: R2}\n- text\n"
    rows = [(1, RULESET_FILE, first), (1, RULESET_FILE, first), (2, RULESET_FILE, "rules: [{id: R1, severity: info}]"),
            (3, RULESET_FILE, "rules: ["), (4, "elsewhere.yaml", first)]
    listed = rulesets.listed_rules(spark.createDataFrame(rows, "repo_id long, path string, content string"))
    violations = [(1, "R1"), (1, "R1"), (3, "R1"), (2, "r1"), (2, None), (9, "R9")]
    found = rulesets.rule_catalog(listed, spark.createDataFrame(violations, "repo_id long, rule_id string"))
    assert sorted(map(tuple, found.collect())) == [
        ("R1", 2, ["info", "major"], 2, 1), ("R2", 1, [], 0, 0), ("R9", 0, [], 1, 1), ("r1", 0, [], 1, 1),
    ]
