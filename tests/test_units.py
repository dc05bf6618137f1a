"""Small hand-made inputs for the per-row rules of the operators."""

from pyspark.sql import functions as F

from migrawatch.functions.numeric import ratio_half_even
from migrawatch.functions.paths import normalize_path, walk_key
from migrawatch.functions.text import clean_value, scrub
from migrawatch.operators import build, catalog, config, runs
from migrawatch.operators.registry import clean_registry


def _tree(spark, rows):
    return spark.createDataFrame(rows, "repo_id long, path string, content string")


def test_schema_names(spark):
    rows = [
        (1, "a.sql", "create schema if not exists Sales;"),
        (2, "a.sql", 'CREATE SCHEMA "my_s";'),
        (3, "a.sql", ""),
        (4, "a.sql", "CREATE TABLE t (a int);"),
        (5, "b.sql", "CREATE SCHEMA later;"),
        (5, "a/x.sql", "CREATE SCHEMA first;"),
    ]
    got = {r.repo_id: (r.schema_name, r.login) for r in catalog.first_schema(_tree(spark, rows)).collect()}
    assert got == {
        1: ("Sales", "lb_Sales"), 2: ("my_s", "lb_my_s"), 3: (None, None), 4: (None, None), 5: ("first", "lb_first"),
    }


def test_granted_roles(spark):
    rows = [
        (1, "a.sql", "GRANT SELECT ON t TO r1, r2;"),
        (2, "a.sql", "GRANT USAGE ON SCHEMA s TO PUBLIC, app;"),
        (3, "a.sql", "ALTER DEFAULT PRIVILEGES IN SCHEMA s GRANT SELECT ON TABLES TO reader;"),
        (4, "a.sql", "INSERT INTO t VALUES ('from a TO b');"),
        (5, "a.sql", "CREATE TABLE p PARTITION OF t FOR VALUES FROM (1) TO (10);"),
        (6, "a.sql", "GRANT r TO pg_monitor, PG_MONITOR, public;"),
    ]
    got = sorted((r.repo_id, r.role) for r in catalog.grant_roles(_tree(spark, rows)).collect())
    assert got == [(1, "r1"), (1, "r2"), (2, "app"), (3, "reader"), (6, "PG_MONITOR")]


def test_walk_order_puts_directory_contents_before_sibling_file(spark):
    df = spark.createDataFrame([("a.sql",), ("a/x.sql",), ("b.sql",)], "path string")
    assert [r.path for r in df.orderBy(walk_key("path")).collect()] == ["a/x.sql", "a.sql", "b.sql"]


def test_include_paths_normalise(spark):
    df = spark.createDataFrame([("a\\b\\c.xml",), ("./a/../b/c.xml",), ("../x.xml",), ("a//b/./c.xml",)], "p string")
    assert [r.n for r in df.select(normalize_path("p").alias("n")).collect()] == ["a/b/c.xml", "b/c.xml", "../x.xml", "a/b/c.xml"]


def test_properties_lines_and_engine(spark):
    text = "# c\nurl = jdbc:oracle:thin:@h\r\nurl=jdbc:postgresql://h/db\n\nkey: value\ndriver=org.postgresql.Driver"
    files = spark.createDataFrame([(1, text)], "repo_id long, content string")
    lines = config.read_config(files).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [1, 2, 3, 4, 5, 6]
    assert lines[1].raw.endswith("\r") and lines[1].value == "jdbc:oracle:thin:@h"
    assert lines[4].key is None
    engine = config.classify_engine(files.select("repo_id"), files, config.read_config(files)).first()
    assert (engine.url_kind, engine.driver_kind, engine.engine) == ("postgres", "postgres", "POSTGRES")


def test_engine_decisions(spark):
    cases = {
        1: ("url=${DB_URL}\ndriver=org.postgresql.Driver\n", "POSTGRES"),
        2: ("url=jdbc:oracle:thin:@h\ndriver=org.postgresql.Driver\n", "AMBIGUOUS"),
        3: ("url=jdbc:oracle:thin:@h\ndriver=oracle.jdbc.OracleDriver\n", "ORACLE"),
        4: ("url=jdbc:snowflake://x\n", "SNOWFLAKE"),
        5: ("url=jdbc:db2://x\ndriver=com.ibm.db2.jcc.DB2Driver\n", "UNRECOGNISED"),
    }
    files = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "repo_id long, content string")
    ids = files.select("repo_id").unionByName(spark.createDataFrame([(9,)], "repo_id long"))
    got = {r.repo_id: r.engine for r in config.classify_engine(ids, files, config.read_config(files)).collect()}
    assert got == {**{k: v[1] for k, v in cases.items()}, 9: "NO_PROPERTIES"}


def test_patched_properties_are_stable(spark):
    text = "# keep\nurl=old\nextra=1\nurl=second\nusername=u"
    files = spark.createDataFrame([(1, text)], "repo_id long, content string")
    # Made-up connection values and password for the test.
    run = spark.createDataFrame(
        [(7, 1, "db", 5432, "alias", 6543, "lb_x", "pw-secret-1", "app_db", ["pw-secret-1"])],
        "run_id long, repo_id long, db_host string, db_port int, alias_host string, alias_port int, "
        "db_user string, db_password string, db_name string, secrets array<string>",
    )
    once = config.patched_files(run, files, config.read_config(files)).first().content
    assert once == ("# keep\nurl=jdbc:postgresql://alias:6543/app_db\nextra=1\nurl=second\nusername=lb_x\n"
                    "password=pw-secret-1\ndriver=org.postgresql.Driver\n")
    files2 = spark.createDataFrame([(1, once)], "repo_id long, content string")
    twice = config.patched_files(run, files2, config.read_config(files2)).first().content
    assert twice == once
    log = {r.key: (r.before, r.after) for r in config.patch_log(run, files, config.read_config(files)).collect()}
    assert log["password"] == ("[REDACTED]", "[REDACTED]") and log["url"][0] == "old" and log["driver"][0] == ""


POM = """<project>
  <build>
    <plugins>
      <plugin>
        <groupId>other</groupId><artifactId>x</artifactId>
      </plugin>
      <plugin>
        <groupId>dev.schemaflow</groupId>
        <artifactId>schemaflow-maven-plugin</artifactId>
        {deps}
      </plugin>
    </plugins>
  </build>
</project>"""


def test_build_file_patch_cases_and_idempotence(spark):
    rows = [
        (1, "pom.xml", POM.format(deps="")),
        (2, "pom.xml", POM.format(deps="<dependencies>\n          <dependency><groupId>a</groupId></dependency>\n        </dependencies>")),
        (3, "pom.xml", POM.format(deps="<dependencies><dependency><groupId>dev.jdbc.pg</groupId></dependency></dependencies>")),
        (4, "pom.xml", "<project><plugins><plugin><groupId>x</groupId></plugin></plugins></project>"),
        (5, "pom.xml", POM.format(deps="<dependencies>")),
    ]
    out = build.patch_build_files(_tree(spark, rows))
    got = {r.repo_id: r.outcome for r in out.collect()}
    assert got == {1: "INJECTED", 2: "INJECTED", 3: "PRESENT", 4: "NO_PLUGIN", 5: "ERROR"}
    again = {r.repo_id: r.outcome for r in build.repatch(out.select("repo_id", "patched")).collect()}
    assert again[1] == again[2] == "PRESENT"
    patched = {r.repo_id: r.patched for r in out.collect()}
    original = dict((r[0], r[2]) for r in rows)
    for k in (1, 2):
        assert patched[k].count("dev.jdbc.pg") == 1
        head = original[k].split("</plugin>")[0]
        assert patched[k].startswith(head[: head.rfind("<dependencies>") if "<dependencies>" in head else len(head) - 20])
    assert patched[4] == original[4]


def test_scrub_order_and_empty_secrets(spark):
    df = spark.createDataFrame([("a token abc and abc, xyz", ["", "abc", "abc", "xyz"])], "t string, s array<string>")
    assert df.select(scrub("t", "s").alias("x")).first().x == "a token [REDACTED] and [REDACTED], [REDACTED]"
    df2 = spark.createDataFrame([("key=abc", ["abc", "RED"])], "t string, s array<string>")
    # A later secret matching inside the marker is replaced inside it.
    assert df2.select(scrub("t", "s").alias("x")).first().x == "key=[[REDACTED]ACTED]"


def test_registry_cleaning(spark):
    # Made-up URLs and credentials for the test.
    rows = [
        (1, "\x1b[C\x1b[1;32mhttps://u:t@h/r.git\x1b[0m \r", " main\x7f", None, None),
        (2, "git@h:o/r.git", "", None, "origin/develop"),
        (3, "ssh://h/r", None, None, None),
        (4, "\x1bOA../r", None, None, None),
        (5, "", None, "git://h/r", None),
        (6, None, None, None, None),
    ]
    repos = spark.createDataFrame(rows, "repo_id long, repo_url string, base_branch string, detected_url string, upstream string")
    got = {r.repo_id: (r.url, r.base_branch, r.is_ssh, r.needs_token, r.display_url) for r in clean_registry(repos).collect()}
    assert got[1] == ("https://u:t@h/r.git", "main", False, True, "https://<redacted>@h/r.git")
    assert got[2] == ("git@h:o/r.git", "develop", True, False, "git@h:o/r.git")
    assert got[3][2] is True and got[4][0] == "../r" and got[4][2] is False
    assert got[5] == ("git://h/r", None, False, True, "git://h/r")
    assert got[6] == (None, None, False, False, None)


def test_clean_value_trims_unicode_space(spark):
    df = spark.createDataFrame([(" \tvalue \x00",)], "v string")
    assert df.select(clean_value("v").alias("c")).first().c == "value"


def test_duration_labels(spark):
    df = spark.createDataFrame([(0,), (16,), (26999,), (72000,), (120500,), (None,)], "ms long")
    got = [r.x for r in df.select(runs.duration_label(F.col("ms")).alias("x")).collect()]
    assert got == ["0ms", "16ms", "26s", "1m 12s", "2m", None]


def test_rounding_is_exact_half_even(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (5, 8), (2, 3), (0, 0)], "n long, d long")
    got = [r.x for r in df.select(ratio_half_even("n", "d", 1, 2).alias("x")).collect()]
    assert got == [0.12, 0.38, 0.62, 0.67, None]


def test_rank_by_sort_spans_partitions(spark):
    from pyspark.sql import Window

    from migrawatch.operators.sequences import rank_by_sort

    rows = [(1, f"d{i % 7}/f{i:04d}.sql") for i in range(2000)] + [(2, "a.sql"), (2, "a/x.sql"), (3, "z.sql")]
    df = spark.createDataFrame(rows, "repo_id long, path string")
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {(r.repo_id, r.path): r.rk for r in rank_by_sort(df, ["repo_id"], [walk_key("path")], "rk").collect()}
        spread = rank_by_sort(df, ["repo_id"], [walk_key("path")], "rk").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    want = {
        (r.repo_id, r.path): r.rk
        for r in df.withColumn("rk", F.row_number().over(Window.partitionBy("repo_id").orderBy(walk_key("path")))).collect()
    }
    assert got == want
    assert spread > 1
