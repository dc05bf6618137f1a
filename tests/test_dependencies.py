"""What scripts create, use and drop, on made-up scripts."""

from migrawatch.functions.paths import INPUT_DIR
from migrawatch.operators import dependencies

FORWARD = """
create table if not exists App.Orders (id int, note text DEFAULT 'x; DROP TABLE app.orders');
CREATE TABLE app.lines (id int); CREATE UNIQUE INDEX CONCURRENTLY ix_a ON app.orders (id);
CREATE INDEX ix_b ON ONLY app.lines (id); CREATE INDEX ix_c ON loose (id); CREATE INDEX ON app.lines (id);
CREATE OR REPLACE FUNCTION app.f(a int, b text) RETURNS int AS $$ begin; DROP TABLE app.lines; end $$;
CREATE TABLE scratch (id int); DROP TABLE scratch;
DROP TABLE IF EXISTS kept; CREATE TABLE kept (id int); -- DROP TABLE kept;
CREATE SCHEMA "My Area"; CREATE VIEW "My Area".V AS SELECT 1; CREATE TEMP TABLE t (id int);
"""


def leftovers(spark, forward, rollback):
    rows = [(1, "tree", INPUT_DIR + "N0001_TA_X.sql", forward)] * 2
    if rollback is not None:
        rows.append((1, "tree", INPUT_DIR + "N0001_TA_X_RB.SQL", rollback))
    files = spark.createDataFrame(rows, "repo_id long, origin string, path string, content string")
    found = dependencies.rollback_leftovers(files).collect()
    assert {r.rollback_path for r in found} <= {None if rollback is None else INPUT_DIR + "N0001_TA_X_RB.SQL"}
    return sorted((r.kind, r.object_name) for r in found)


def test_without_a_rollback_everything_stays(spark):
    assert leftovers(spark, FORWARD, None) == [
        ("FUNCTION", "app.f"), ("INDEX", "ix_a"), ("INDEX", "ix_b"), ("INDEX", "ix_c"), ("SCHEMA", "My Area"),
        ("TABLE", "app.lines"), ("TABLE", "app.orders"), ("TABLE", "kept"), ("VIEW", "My Area.v"),
    ]


def test_rollback_drops_lists_and_what_belongs_to_them(spark):
    rollback = """DROP FUNCTION IF EXISTS app.f(int, text), other(int); drop table APP.orders , kept cascade;
    DROP INDEX app.ix_b, public.ix_c; DROP VIEW app.lines; DROP SCHEMA "My Area" CASCADE;"""
    assert leftovers(spark, FORWARD, rollback) == [("TABLE", "app.lines")]
    assert leftovers(spark, FORWARD, "DROP SCHEMA app CASCADE; DROP SCHEMA \"My Area\"; DROP INDEX other.ix_b") == [
        ("INDEX", "ix_c"), ("TABLE", "kept"), ("VIEW", "My Area.v"),
    ]


def test_rollback_without_text_drops_nothing(spark):
    files = [(1, "tree", INPUT_DIR + "N0001_TA_X.sql", "CREATE TYPE mood AS ENUM ('a')"), (1, "tree", INPUT_DIR + "N0001_TA_X_RB.sql", None),
             (1, "tree", INPUT_DIR + "bad.sql", "CREATE TABLE t (a int)"), (1, "pending", "N0002_TA_Y.sql", "CREATE TABLE t (a int)")]
    found = dependencies.rollback_leftovers(spark.createDataFrame(files, "repo_id long, origin string, path string, content string"))
    assert [(r.kind, r.object_name, r.rollback_path) for r in found.collect()] == [("TYPE", "mood", INPUT_DIR + "N0001_TA_X_RB.sql")]


def test_used_tables():
    script = """CREATE TABLE a (x int REFERENCES app.B (id), "REFERENCES c" int); ALTER TABLE IF EXISTS ONLY d ADD FOREIGN KEY (x)
    references "E e"(id); INSERT INTO f VALUES ('UPDATE g'); update only h SET x = 1; DELETE FROM i; CREATE INDEX ON j (x);
    CREATE UNIQUE INDEX IF NOT EXISTS "k ON l" ON m (x); SELECT * FROM n; CREATE VIEW o AS SELECT 1;"""
    created, used = dependencies.created_and_used_tables(script)
    assert created == ["a"] and used == ["app.b", "d", "E e", "f", "h", "i", "j", "m"]


def test_script_order(spark):
    rows = [
        (1, "N0001_TA_A.sql", "CREATE TABLE a (x int REFERENCES b); INSERT INTO a VALUES (1); UPDATE z SET x = 1"),
        (1, "N0003_TA_B.sql", "CREATE TABLE b (x int)"), (1, "U0003_TA_AB.sql", "CREATE TABLE b (x int)"),
        (1, "N0002_DML_C.sql", "DELETE FROM b; DELETE FROM c; DELETE FROM d"),
        (1, "N0004_TA_C.sql", "CREATE TABLE c (x int)"), (1, "free name.sql", "CREATE TABLE c (x int); DELETE FROM b"),
        (1, "N0001_TA_A_RB.sql", "CREATE TABLE d (x int); DELETE FROM nowhere"), (1, "N0009_TA_N.sql", None),
        (2, "N0001_TA_A.sql", "DELETE FROM a"), (2, "N0001_TA_A.sql", "DELETE FROM a"),
    ]
    tree = spark.createDataFrame([(i, INPUT_DIR + p, c) for i, p, c in rows], "repo_id long, path string, content string")
    found = dependencies.script_order_problems(tree).collect()
    short = lambda path: path and path.removeprefix(INPUT_DIR)
    assert sorted((r.repo_id, short(r.path), r.table_name, r.problem, short(r.creator)) for r in found) == [
        (1, "N0001_TA_A.sql", "b", "LATE", "N0003_TA_B.sql"), (1, "N0001_TA_A.sql", "z", "MISSING", None),
        (1, "N0002_DML_C.sql", "b", "LATE", "N0003_TA_B.sql"), (1, "N0002_DML_C.sql", "d", "MISSING", None),
        (2, "N0001_TA_A.sql", "a", "MISSING", None),
    ]
