"""Explicit schemas of the fleet tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so no schema is ever
inferred and Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, TS, D = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNT_IMAGE = _schema(
    ("holder_name", S),
    ("branch_code", S),
    ("balance_cents", L),
    ("status", S),
    ("opened_on", D),
    ("updated_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "repos": _schema(
        ("repo_id", L),
        ("repo_url", S),
        ("base_branch", S),
        ("detected_url", S),
        ("upstream", S),
        ("keep_workspace", B),
        ("registered_at", TS),
    ),
    "repo_files": _schema(
        ("repo_id", L), ("origin", S), ("path", S), ("content", S)
    ),
    "file_manifest": _schema(
        ("repo_id", L), ("path", S), ("sha256", S), ("taken_at", TS)
    ),
    "runs": _schema(
        ("run_id", L),
        ("repo_id", L),
        ("started_at", TS),
        ("ended_at", TS),
        ("repo_url", S),
        ("base_branch", S),
        ("keep_workspace", B),
        ("db_host", S),
        ("db_port", I),
        ("alias_host", S),
        ("alias_port", I),
        ("db_user", S),
        ("db_password", S),
        ("db_name", S),
        ("secrets", T.ArrayType(S, True)),
    ),
    "run_steps": _schema(
        ("run_id", L),
        ("seq", I),
        ("name", S),
        ("status", S),
        ("duration_ms", L),
        ("error", S),
        ("trace", S),
        ("ended_at", TS),
    ),
    "command_logs": _schema(
        ("run_id", L),
        ("seq", I),
        ("name", S),
        ("exit_code", I),
        ("cancelled", B),
        ("duration_ms", L),
        ("trace", S),
        ("ended_at", TS),
    ),
    "step_events": _schema(
        ("run_id", L), ("name", S), ("done", B), ("failed", B), ("ts", TS)
    ),
    "raw_reports": _schema(
        ("run_id", L), ("repo_id", L), ("content", S), ("written_at", TS)
    ),
    "commits": _schema(
        ("repo_id", L), ("sha", S), ("parent_sha", S), ("committed_at", TS)
    ),
    "git_refs": _schema(("repo_id", L), ("ref", S), ("sha", S)),
    "accounts": _schema(
        ("account_id", L),
        ("holder_name", S),
        ("branch_code", S),
        ("balance_cents", L),
        ("status", S),
        ("opened_on", D),
        ("updated_at", TS),
    ),
    "account_changes": _schema(
        ("seq", L),
        ("tag", S),
        ("op", S),
        ("account_id", L),
        ("after", ACCOUNT_IMAGE),
        ("undo_op", S),
        ("undo_after", ACCOUNT_IMAGE),
    ),
}

ACCOUNT_COLUMNS = [f.name for f in SCHEMAS["accounts"].fields]
IMAGE_COLUMNS = [f.name for f in ACCOUNT_IMAGE.fields]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one fleet table from ``folder`` with its declared schema.

    All dates, hours and formatted timestamps of the library are UTC, so
    the session's time zone is pinned to UTC here.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
