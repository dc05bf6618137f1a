"""Loading real folders, preparing trees and publishing run folders."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from migrawatch.functions.paths import BUILD_FILE, INPUT_DIR, PROPERTIES_FILE
from migrawatch.plans import audit, repository, runs, workspaces
from migrawatch.sources import folders
from migrawatch.sources.tables import SCHEMAS, read_table

from compare import spark_rows

# Made-up files whose names and bytes ordinary file readers trip over.
ODD_FILES = {
    "plain.txt": b"text\r\nwith \xef\xbb\xbf mark\n",
    ".hidden": b"kept",
    "_private/_SUCCESS": b"",
    "a b/100%/#1 \xc3\xa9.SQL": b"\xef\xbb\xbfselect 1;",
    "bin/data.bin": b"\xff\xfe\x00",
    "deep/er/and/deeper/x": b"\x00nul",
}


def put(root, files):
    for name, data in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_loaded_files_are_exactly_those_on_disk(spark, scratch_dir, scheme):
    put(f"{scratch_dir}/repos/7", ODD_FILES)
    put(f"{scratch_dir}/repos/8", {"only": b"one"})
    put(f"{scratch_dir}/repos", {"notes.txt": b"no workspace", "old/x": b"no number"})
    put(f"{scratch_dir}/runs/7", {"report.json": b"{}"})
    os.makedirs(f"{scratch_dir}/runs/9")

    def text(data):
        try:
            return data.decode()
        except UnicodeDecodeError:
            return None

    expected = {("repo", 7, name, len(data), text(data)) for name, data in ODD_FILES.items()}
    expected |= {("repo", 8, "only", 3, "one"), ("run", 7, "report.json", 2, "{}")}
    where = [f"{scheme}{scratch_dir}/{name}" for name in ("repos", "runs", "table")]
    for _ in range(2):
        rows = list(map(tuple, workspaces.load_workspaces(spark, *where).collect()))
        assert len(rows) == len(expected) and set(rows) == expected


def test_loaded_folders_can_be_audited(spark, sf001, scratch_dir):
    files = read_table(spark, sf001, "repo_files").where("origin = 'tree' AND content IS NOT NULL").distinct()
    placed = files.select(F.concat_ws("/", F.col("repo_id").cast("string"), "path").alias("path"), "content")
    assert folders.write_files(placed, f"{scratch_dir}/repos") == files.count()
    os.makedirs(f"{scratch_dir}/runs")
    loaded = workspaces.as_repo_files(
        workspaces.load_workspaces(spark, f"{scratch_dir}/repos", f"{scratch_dir}/runs", f"{scratch_dir}/table")
    )
    repos = read_table(spark, sf001, "repos")
    assert spark_rows(audit.audit(repos, loaded)) == spark_rows(audit.audit(repos, files))


def test_writing_again_replaces_files(spark, scratch_dir):
    for content in ("first", "second", None):
        files = spark.createDataFrame([("a/x", content), ("a/b/y", content)], "path string, content string")
        assert folders.write_files(files, scratch_dir) == 2
        assert {p.name for p in Path(scratch_dir).rglob("*")} == {"a", "b", "x", "y"}
        assert Path(scratch_dir, "a/x").read_text() == (content or "")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_prepared_trees_combine_the_single_steps(spark, scratch_dir, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    found = {r.repo_id: r for r in workspaces.write_prepared_workspaces(spark, folder, scratch_dir).collect()}
    latest = {}
    for r in sorted(read_table(spark, folder, "runs").collect(), key=lambda r: (r.started_at, r.run_id)):
        latest[r.repo_id] = r
    registered = {r.repo_id for r in read_table(spark, folder, "repos").collect()}
    assert {k: r.run_id for k, r in found.items()} == {k: r.run_id for k, r in latest.items() if k in registered}

    usage = {r.repo_id for r in repository.pending_inputs(spark, folder).collect() if r.usage_error}
    absent = {r.repo_id for r in repository.check_layout(spark, folder).collect() if r.item != "ruleset"}
    accepted = {r.repo_id for r in repository.classify_engine(spark, folder).collect() if r.accepted}
    built = {r.repo_id: r for r in repository.patch_build_files(spark, folder).collect()}
    connected = {r.run_id: r.content for r in repository.patched_config_files(spark, folder).collect()}
    trees = {}
    for r in repository.overlay_scripts(spark, folder).collect():
        trees.setdefault(r.repo_id, {})[r.path] = r
    stored = {}
    for r in spark.read.parquet(os.path.join(scratch_dir, "trees")).collect():
        assert stored.setdefault(r.repo_id, {}).setdefault(r.path, r.content) == r.content
    for repo_id, row in found.items():
        blocked = (
            "input-check" if repo_id in usage else "clone" if repo_id in absent
            else "engine-guard" if repo_id not in accepted
            else "pom-driver-inject" if repo_id not in built or built[repo_id].outcome == "ERROR" else None
        )
        assert row.blocked_at == blocked
        if blocked:
            assert row[3:] == (None,) * 4 and repo_id not in stored
            continue
        expected = {path: r.content for path, r in trees[repo_id].items()}
        expected[BUILD_FILE] = built[repo_id].patched
        expected[PROPERTIES_FILE] = connected[row.run_id]
        assert stored[repo_id] == expected and row.files == len(expected)
        assert row.scripts == sum(path.startswith(INPUT_DIR) for path in expected)
        assert row.driver_added == (built[repo_id].outcome == "INJECTED")
    blocked = spark.read.parquet(os.path.join(scratch_dir, "blocked")).collect()
    assert {r.repo_id: r.blocked_at for r in blocked} == {k: r.blocked_at for k, r in found.items() if r.blocked_at}


def test_changed_keys_counts_other_values(spark, scratch_dir):
    # A made-up properties file with one value that stays, one that changes and two missing keys.
    tree = [(1, "tree", PROPERTIES_FILE, "url=jdbc:postgresql://h:1/d\nusername=old\nusername=u\n")]
    run = dict.fromkeys(SCHEMAS["runs"].names) | dict(
        run_id=5, repo_id=1, db_host="h", db_port=1, db_name="d", db_user="u", db_password="", alias_host=""
    )
    from migrawatch.operators import catalog, config

    files = config.properties_files(catalog.tree_of(spark.createDataFrame(tree, SCHEMAS["repo_files"])))
    changed = config.changed_keys(spark.createDataFrame([run], SCHEMAS["runs"]), files, config.read_config(files))
    assert list(map(tuple, changed.collect())) == [(1, 5, 2)]


def test_every_run_has_its_own_folder(spark, sf001, scratch_dir):
    for name in ("run_steps", "command_logs"):
        read_table(spark, sf001, name).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    # All runs start in the same second and share one label.
    table = read_table(spark, sf001, "runs").withColumn("started_at", F.lit("2026-06-18 19:45:06.7").cast("timestamp"))
    table.write.parquet(f"{scratch_dir}/in/runs.parquet")
    reports = read_table(spark, sf001, "raw_reports")
    reports.unionByName(reports.withColumn("run_id", F.lit(1).cast("long"))).write.parquet(f"{scratch_dir}/in/raw_reports.parquet")
    ids = {r.run_id for r in table.collect()}
    texts = {r.run_id: r.content for r in reports.collect()}
    secrets = {r.run_id: [s for s in r.secrets if s and len(s) >= 4 and s not in "[REDACTED]"] for r in table.collect()}
    documents = {r.run_id: json.loads(r.document) for r in runs.write_run_reports(spark, f"{scratch_dir}/in").collect()}
    for _ in range(2):
        index = runs.publish_run_folders(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect()
        assert {r.run_id: r[1:3] for r in index} == {i: ("2026-06-18_19-45-06", len(ids)) for i in ids}
        names = {r.run_id: r.folder for r in spark.read.parquet(f"{scratch_dir}/out/index").collect()}
        assert {p.name for p in Path(scratch_dir, "out/runs").iterdir()} == set(names.values())
        assert len(set(names.values())) == len(ids)
        for row in index:
            root = Path(scratch_dir, "out/runs", names[row.run_id])
            log, report = (root / "execution.log").read_text(), (root / "report.json").read_text()
            assert log.startswith("#") and json.loads(report) == documents[row.run_id]
            assert not any(s in log or s in report for s in secrets[row.run_id])
            checker = root / "script-report/json/validation_report.json"
            assert row.has_checker_report == checker.exists() == (row.run_id in texts)
            assert not checker.exists() or checker.read_bytes().decode() == texts[row.run_id]
