"""Fleet audit: one verdict per registered repository, and its incremental form.

The audit applies the checks in a fixed order (pending inputs, layout,
engine, rule set, rules, first tag); the first that fails names the
verdict. Every check is a per-repository aggregate, so the whole audit is
one lazy plan of scans, per-file projections, shuffles by ``repo_id`` and
left joins from the registry.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from migrawatch.operators import catalog, changelog, config, fingerprints, layout, lint
from migrawatch.operators.registry import clean_registry
from migrawatch.session import complete_versions, cut_lineage
from migrawatch.sources.tables import SCHEMAS, read_table

CHECK_ORDER = ["pending_inputs", "layout", "engine", "ruleset", "rules", "first_tag"]

VERDICT_COLUMNS = ["repo_id", "status", "failed_check", "engine", "schema_name", "role_count", "first_tag", "score"]


def audit(repos: DataFrame, repo_files: DataFrame) -> DataFrame:
    """The verdict of every repository in ``repos`` from its files."""
    tree = catalog.tree_of(repo_files)
    ids = repos.select("repo_id")
    pending = layout.pending_inputs(repos, repo_files).select("repo_id", "usage_error")
    missing = (
        layout.check_layout(repos, tree)
        .groupBy("repo_id")
        .agg(
            F.bool_or(F.col("item").isin("properties", "master_dir")).alias("lacks_layout"),
            F.bool_or(F.col("item") == "ruleset").alias("lacks_ruleset"),
        )
    )
    props = config.properties_files(tree)
    engines = config.classify_engine(
        repo_files.select("repo_id").distinct(), props, config.read_config(props)
    ).select("repo_id", "engine")
    overlaid = layout.overlaid_tree(repo_files)
    inputs = lint.lint_inputs(overlaid)
    scores = (
        lint.rule_scores(inputs, lint.lint(lint.scanned(inputs)))
        .where(F.col("level") == "repo")
        .select("repo_id", F.col("status").alias("rule_status"), "score")
    )
    schemas = catalog.first_schema(overlaid).select("repo_id", "schema_name")
    roles = catalog.grant_roles(overlaid).groupBy("repo_id").agg(F.count(F.lit(1)).cast("int").alias("role_count"))
    tags = changelog.first_tag(tree).select("repo_id", F.col("tag").alias("first_tag"))
    joined = (
        ids.join(pending, "repo_id", "left")
        .join(missing, "repo_id", "left")
        .join(engines, "repo_id", "left")
        .join(scores, "repo_id", "left")
        .join(schemas, "repo_id", "left")
        .join(roles, "repo_id", "left")
        .join(tags, "repo_id", "left")
    )
    fails = {
        "pending_inputs": F.coalesce(F.col("usage_error"), F.lit(True)),
        "layout": F.coalesce(F.col("lacks_layout"), F.lit(False)),
        "engine": ~F.coalesce(F.col("engine") == "POSTGRES", F.lit(False)),
        "ruleset": F.coalesce(F.col("lacks_ruleset"), F.lit(False)),
        "rules": ~lint.gate_status(F.col("rule_status")),
        "first_tag": F.col("first_tag").isNull(),
    }
    failed = None
    for name in CHECK_ORDER:
        failed = F.when(fails[name], F.lit(name)) if failed is None else failed.when(fails[name], F.lit(name))
    staged = joined.withColumn("failed_check", failed)
    status = (
        F.when(F.col("failed_check").isNull(), "PASSED")
        .when(F.col("failed_check") == "pending_inputs", "USAGE_ERROR")
        .otherwise("FAILED")
    )
    return staged.select(
        "repo_id", status.alias("status"), "failed_check", "engine", "schema_name",
        F.coalesce(F.col("role_count"), F.lit(0)).cast("int").alias("role_count"), "first_tag", "score",
    )


def audit_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per registered repository."""
    return audit(read_table(spark, folder, "repos"), read_table(spark, folder, "repo_files"))


def changed_repos(spark: SparkSession, folder: str, manifest: DataFrame | None = None) -> DataFrame:
    """Registered repositories whose tree is new or changed since the last snapshot.

    ``manifest`` is that snapshot, by default the ``file_manifest`` table.
    """
    if manifest is None:
        manifest = read_table(spark, folder, "file_manifest")
    fp = fingerprints.tree_fingerprints(
        catalog.tree_of(read_table(spark, folder, "repo_files")), manifest
    )
    changed = fp.where(F.col("outcome").isin("NEW", "CHANGED")).select("repo_id")
    return read_table(spark, folder, "repos").select("repo_id").join(changed, "repo_id", "left_semi")


def incremental_fleet_audit(spark: SparkSession, folder: str, manifest: DataFrame | None = None) -> DataFrame:
    """Verdicts of the changed repositories only.

    A verdict depends only on the repository's own rows, so both inputs are
    cut to the changed repositories before the audit runs.
    """
    # The changed set is used by both semi-joins and by every check below;
    # keeping it avoids fingerprinting the trees once per use.
    changed = cut_lineage(changed_repos(spark, folder, manifest))
    repos = read_table(spark, folder, "repos").join(changed, "repo_id", "left_semi")
    files = read_table(spark, folder, "repo_files").join(changed, "repo_id", "left_semi")
    return audit(repos, files)


def clean_repo_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The registry with cleaned URLs and branches, SSH flag and display URL."""
    return clean_registry(read_table(spark, folder, "repos"))


def provisioning_statements(runs: DataFrame, overlaid: DataFrame) -> DataFrame:
    """Ordered role, grant and schema statements each run's database needs.

    Nothing is executed; the password is shown only as ``[REDACTED]``.
    """
    schema = catalog.first_schema(overlaid).where(F.col("login").isNotNull()).select("repo_id", "login")
    roles = catalog.grant_roles(overlaid).join(schema.select("repo_id"), "repo_id", "left_semi")
    ranked = roles.withColumn(
        "_r", F.row_number().over(Window.partitionBy("repo_id").orderBy("role"))
    )
    counts = ranked.groupBy("repo_id").agg(F.max("_r").alias("_n"))
    base = runs.select("run_id", "repo_id", "db_name").join(schema, "repo_id", "inner").join(counts, "repo_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))

    def q(c):
        return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))

    fixed = base.select(
        "run_id",
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("ord"), F.lit("create_login").alias("kind"), F.col("login").alias("target"),
                         F.concat(F.lit("CREATE ROLE "), q(F.col("login")),
                                  F.lit(" WITH LOGIN PASSWORD '[REDACTED]'")).alias("statement")),
                F.struct((n + 2).alias("ord"), F.lit("grant_database").alias("kind"), F.col("db_name").alias("target"),
                         F.concat(F.lit("GRANT CONNECT, CREATE ON DATABASE "), q(F.col("db_name")), F.lit(" TO "),
                                  q(F.col("login"))).alias("statement")),
                F.struct((n + 3).alias("ord"), F.lit("create_schema").alias("kind"), F.col("login").alias("target"),
                         F.concat(F.lit("CREATE SCHEMA IF NOT EXISTS "), q(F.col("login"))).alias("statement")),
                F.struct((n + 4).alias("ord"), F.lit("schema_owner").alias("kind"), F.col("login").alias("target"),
                         F.concat(F.lit("ALTER SCHEMA "), q(F.col("login")), F.lit(" OWNER TO "),
                                  q(F.col("login"))).alias("statement")),
            )
        ),
    )
    granted = base.select("run_id", "repo_id").join(ranked, "repo_id").select(
        "run_id", (F.col("_r") + 1).alias("ord"), F.lit("create_role").alias("kind"), F.col("role").alias("target"),
        F.concat(F.lit("CREATE ROLE "), q(F.col("role"))).alias("statement"),
    )
    return fixed.unionByName(granted).select("run_id", F.col("ord").cast("int"), "kind", "target", "statement")


def provisioning_plan(spark: SparkSession, folder: str) -> DataFrame:
    """For every run, the statements its database needs before migrations."""
    overlaid = layout.overlaid_tree(read_table(spark, folder, "repo_files"))
    return provisioning_statements(read_table(spark, folder, "runs"), overlaid)


def run_audit(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Audit the whole fleet and write the verdict table, replacing any earlier one."""
    verdicts = audit_fleet(spark, folder)
    verdicts.repartition("repo_id").write.mode("overwrite").parquet(os.path.join(out_dir, "verdicts"))
    return spark.read.parquet(os.path.join(out_dir, "verdicts"))


def run_incremental_audit(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Re-audit changed repositories and merge them into a versioned verdict store.

    The store holds ``verdicts/version=N`` and ``manifest/version=N``
    snapshots. A new version is the previous one minus the changed
    repositories plus their new verdicts; the current file listing becomes
    the manifest that the next run compares with. Versions are written once
    and count only when both writes finished, so a stop half-way leaves the
    last complete version in place.
    """
    root = os.path.join(store, "verdicts")
    manifests = os.path.join(store, "manifest")
    both = set(complete_versions(spark, root)) & set(complete_versions(spark, manifests))
    last = max(both, default=None)
    manifest = None if last is None else spark.read.parquet(os.path.join(manifests, f"version={last}"))
    fresh = incremental_fleet_audit(spark, folder, manifest)
    nxt = 0 if last is None else last + 1
    if last is None:
        merged = fresh
    else:
        previous = spark.read.parquet(os.path.join(root, f"version={last}")).select(*VERDICT_COLUMNS)
        merged = previous.join(fresh.select("repo_id"), "repo_id", "left_anti").unionByName(fresh)
    merged.write.mode("overwrite").parquet(os.path.join(root, f"version={nxt}"))
    listing = fingerprints.current_listing(catalog.tree_of(read_table(spark, folder, "repo_files")))
    listing.select(
        "repo_id", "path", F.col("hash").alias("sha256"), F.current_timestamp().alias("taken_at")
    ).select([F.col(f.name).cast(f.dataType) for f in SCHEMAS["file_manifest"].fields]).write.mode("overwrite").parquet(
        os.path.join(manifests, f"version={nxt}")
    )
    return spark.read.parquet(os.path.join(root, f"version={nxt}"))
