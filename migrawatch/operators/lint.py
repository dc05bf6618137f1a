"""Five table rules over migration scripts, scores, gates and custom checks.

Scanning one script (masking comments and literals, finding CREATE TABLE
and ALTER TABLE ... PRIMARY KEY statements and mis-cased keywords) needs
character positions, which Spark's regex functions do not return; it is a
vectorised pandas UDF over one file per row. The cross-file rule (the
primary key may be added by any forward script of the repository), the
scores per file and per repository and every later step are Spark joins and
aggregates.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from migrawatch.functions.numeric import ratio_half_even
from migrawatch.functions.paths import INPUT_DIR, file_name, is_sql
from migrawatch.session import store_step

# Rule table: id, severity, what it checks.
RULES = [
    ("audit_columns", "blocker", "CREATE TABLE has the audit columns CREATED_AT, CREATED_BY, UPDATED_AT"),
    ("table_name", "blocker", "table name starts TA, TT, TC or TH and has at most 15 characters"),
    ("tablespace", "blocker", "CREATE TABLE names a TABLESPACE"),
    ("primary_key", "critical", "a separate ALTER TABLE adds the primary key"),
    ("keyword_case", "minor", "reserved words are written in upper case"),
]
SEVERITY_WEIGHTS = {"blocker": 32, "critical": 16, "major": 8, "minor": 4, "info": 2}
SEVERITIES = ["blocker", "critical", "major", "minor", "info"]

AUDIT_COLUMNS = ["CREATED_AT", "CREATED_BY", "UPDATED_AT"]
TABLE_PREFIXES = ["TA", "TT", "TC", "TH"]
MAX_TABLE_NAME = 15
# Reserved words that must be written in upper case.
KEYWORDS = [
    "CREATE", "TABLE", "NOT", "NULL", "PRIMARY", "KEY", "ALTER", "ADD", "CONSTRAINT", "INTEGER",
    "BIGINT", "VARCHAR", "TEXT", "NUMERIC", "TIMESTAMP", "BOOLEAN", "DATE", "DEFAULT", "TABLESPACE", "NAME",
]
_KEYWORDS = frozenset(KEYWORDS)

_MASK = re.compile(r"--[^\n]*|/\*.*?(?:\*/|\Z)|'(?:[^']|'')*(?:'|\Z)|\$\$.*?(?:\$\$|\Z)", re.S)
_NAME = r'(?:"[^"]*"|[A-Za-z0-9_$]+)'
_DOTTED = rf"({_NAME}(?:\s*\.\s*{_NAME})*)"
_CREATE = re.compile(rf"\bCREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?{_DOTTED}", re.I | re.A)
_ALTER = re.compile(rf"\bALTER\s+TABLE\s+(?:IF\s+EXISTS\s+)?(?:ONLY\s+)?{_DOTTED}", re.I | re.A)
_PK = re.compile(r"\bPRIMARY\s+KEY\b", re.I | re.A)
_TABLESPACE = re.compile(r"\bTABLESPACE\b", re.I | re.A)
_WORD = re.compile(r"[A-Za-z0-9_]+")
_PARTS = re.compile(_NAME)


def mask(text: str) -> str:
    """Blank comments, single-quoted literals and $$ bodies, keeping newlines."""
    return _MASK.sub(lambda m: re.sub(r"[^\n]", " ", m.group(0)), text)


def _last_part(dotted: str) -> str:
    return _PARTS.findall(dotted)[-1].strip('"')


def _has_word(stmt: str, word: str) -> bool:
    return re.search(rf"(?<![A-Za-z0-9_]){re.escape(word)}(?![A-Za-z0-9_])", stmt, re.I) is not None


def scan_script(text: str) -> dict:
    """CREATE TABLE checks, primary-key tables and mis-cased keywords of one script."""
    masked = mask(text)
    starts = [0, *(m.end() for m in re.finditer("\n", masked))]

    def position(offset: int) -> tuple[int, int]:
        line = bisect_right(starts, offset)
        return line, offset - starts[line - 1] + 1

    creates, pk_tables = [], []
    offset = 0
    for stmt in masked.split(";"):
        m = _CREATE.search(stmt)
        if m:
            table = _last_part(m.group(1))
            line, col = position(offset + m.start())
            upper = table.upper()
            creates.append({
                "line": line,
                "col": col,
                "table_name": table,
                "audit_ok": all(_has_word(stmt, c) for c in AUDIT_COLUMNS),
                "name_ok": any(upper.startswith(p) for p in TABLE_PREFIXES) and len(table) <= MAX_TABLE_NAME,
                "tablespace_ok": _TABLESPACE.search(stmt) is not None,
            })
        a = _ALTER.search(stmt)
        if a and _PK.search(stmt):
            pk_tables.append(_last_part(a.group(1)).upper())
        offset += len(stmt) + 1
    keywords = []
    if creates:
        for w in _WORD.finditer(masked):
            word = w.group(0)
            if word.upper() in _KEYWORDS and word != word.upper():
                line, col = position(w.start())
                keywords.append({"line": line, "col": col})
    return {"creates": creates, "pk_tables": pk_tables, "keywords": keywords}


_POS = T.StructType([T.StructField("line", T.IntegerType()), T.StructField("col", T.IntegerType())])
SCAN_TYPE = T.StructType(
    [
        T.StructField(
            "creates",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("line", T.IntegerType()),
                        T.StructField("col", T.IntegerType()),
                        T.StructField("table_name", T.StringType()),
                        T.StructField("audit_ok", T.BooleanType()),
                        T.StructField("name_ok", T.BooleanType()),
                        T.StructField("tablespace_ok", T.BooleanType()),
                    ]
                )
            ),
        ),
        T.StructField("pk_tables", T.ArrayType(T.StringType())),
        T.StructField("keywords", T.ArrayType(_POS)),
    ]
)


@pandas_udf(SCAN_TYPE)
def _scan(content: pd.Series) -> pd.DataFrame:
    rows = [scan_script(t) for t in content]
    return pd.DataFrame(rows, columns=["creates", "pk_tables", "keywords"])


def lint_inputs(tree: DataFrame, input_dir: str = INPUT_DIR) -> DataFrame:
    """The scripts the rules consider: input-directory ``.sql`` files with content.

    Repeated rows stay; later steps drop them once the contents are gone.
    """
    return tree.where(
        F.col("path").startswith(input_dir) & is_sql("path") & F.col("content").isNotNull()
    ).select("repo_id", "path", "content")


def scanned(scripts: DataFrame) -> DataFrame:
    """``repo_id, path, forward, s`` with the scan result of every script that names a table.

    The results are stored, so each script is scanned once however often they
    are used, and only results move, spread by script rather than repository.
    """
    stem = F.regexp_replace(file_name("path"), r"(?i)\.sql$", "")
    return store_step(
        scripts.where(F.col("content").rlike("(?i)table"))
        .select("repo_id", "path", (~stem.endswith("_RB")).alias("forward"), _scan("content").alias("s"))
        .dropDuplicates(["repo_id", "path"])
    )


def lint(scans: DataFrame) -> DataFrame:
    """One row per check: ``repo_id, path, rule_id, severity, line, col, passed``."""
    creates = scans.select("repo_id", "path", F.explode("s.creates").alias("c"))
    pk = (
        scans.where("forward")
        .select("repo_id", F.explode("s.pk_tables").alias("pk_table"))
        .distinct()
        .withColumn("has_pk", F.lit(True))
    )
    tables = creates.join(pk, (creates.repo_id == pk.repo_id) & (F.upper(F.col("c.table_name")) == pk.pk_table), "left")
    tables = tables.select(creates.repo_id, "path", "c", F.coalesce(F.col("has_pk"), F.lit(False)).alias("pk_ok"))
    checks = F.array(
        *[
            F.struct(F.lit(rid).alias("rule_id"), F.lit(sev).alias("severity"), ok.alias("passed"))
            for (rid, sev, _), ok in zip(
                RULES[:4], [F.col("c.audit_ok"), F.col("c.name_ok"), F.col("c.tablespace_ok"), F.col("pk_ok")]
            )
        ]
    )
    table_rows = tables.select("repo_id", "path", F.col("c.line").alias("line"), F.col("c.col").alias("col"),
                               F.explode(checks).alias("k")).select(
        "repo_id", "path", F.col("k.rule_id").alias("rule_id"), F.col("k.severity").alias("severity"),
        "line", "col", F.col("k.passed").alias("passed"),
    )
    with_tables = scans.where(F.size("s.creates") > 0)
    keyword_rid, keyword_sev = RULES[4][0], RULES[4][1]
    violations = with_tables.select("repo_id", "path", F.explode("s.keywords").alias("p")).select(
        "repo_id", "path", F.lit(keyword_rid).alias("rule_id"), F.lit(keyword_sev).alias("severity"),
        F.col("p.line").alias("line"), F.col("p.col").alias("col"), F.lit(False).alias("passed"),
    )
    clean = with_tables.where(F.size("s.keywords") == 0).select(
        "repo_id", "path", F.lit(keyword_rid).alias("rule_id"), F.lit(keyword_sev).alias("severity"),
        F.lit(None).cast("int").alias("line"), F.lit(None).cast("int").alias("col"), F.lit(True).alias("passed"),
    )
    return table_rows.unionByName(violations).unionByName(clean)


def _score_columns(prefix_counts: bool = True) -> list[Column]:
    passed_w = sum(F.when(F.col("passed") & (F.col("severity") == s), F.lit(w)).otherwise(0) for s, w in SEVERITY_WEIGHTS.items())
    total_w = sum(F.when(F.col("severity") == s, F.lit(w)).otherwise(0) for s, w in SEVERITY_WEIGHTS.items())
    cols = [
        F.count("rule_id").cast("int").alias("evaluated"),
        F.count_if(F.col("passed")).cast("int").alias("passed"),
        *[F.count_if(~F.col("passed") & (F.col("severity") == s)).cast("int").alias(s) for s in SEVERITIES],
        F.sum(F.when(F.col("rule_id").isNotNull(), passed_w)).alias("_pw"),
        F.sum(F.when(F.col("rule_id").isNotNull(), total_w)).alias("_tw"),
    ]
    return cols


def rule_scores(scripts: DataFrame, checks: DataFrame) -> DataFrame:
    """Counts, coverage, score and status per script file and per repository.

    One pass aggregates by ``(repo_id, path)``; the repository level is then
    summed from the file level, so checks are shuffled once.
    """
    files = scripts.select("repo_id", "path").distinct()
    joined = files.join(checks, ["repo_id", "path"], "left")
    per_file = joined.groupBy("repo_id", "path").agg(*_score_columns())
    per_repo = per_file.groupBy("repo_id").agg(
        *[F.sum(c).cast("int").alias(c) for c in ["evaluated", "passed", *SEVERITIES]],
        F.sum("_pw").alias("_pw"), F.sum("_tw").alias("_tw"),
    )

    def finish(df: DataFrame, level: str, empty_status: str, empty_score: float) -> DataFrame:
        violated = sum(F.col(s) for s in SEVERITIES)
        status = (
            F.when(F.col("evaluated") == 0, F.lit(empty_status))
            .when(violated > 0, F.lit("FAIL"))
            .otherwise(F.lit("PASS"))
        )
        score = F.when(F.col("evaluated") == 0, F.lit(empty_score)).otherwise(
            ratio_half_even(F.col("_pw"), F.col("_tw"), 100, 1)
        )
        path = F.col("path") if "path" in df.columns else F.lit(None).cast("string")
        return df.select(
            "repo_id", F.lit(level).alias("level"), path.alias("path"), "evaluated", "passed", *SEVERITIES,
            ratio_half_even(F.col("passed"), F.col("evaluated"), 100, 2).alias("coverage"),
            score.cast("double").alias("score"), status.alias("status"),
        )

    return finish(per_file, "file", "INFO", 0.0).unionByName(finish(per_repo, "repo", "PASS", 100.0))


def gate_status(status: Column) -> Column:
    """A rule status passes only as exactly PASS or INFO; null never passes."""
    return F.coalesce(status.isin("PASS", "INFO"), F.lit(False))


@dataclass(frozen=True)
class FileCheck:
    """A user-supplied check over ``(repo_id, path, content)`` rows.

    ``violates`` is a Column predicate that is true for an offending file;
    ``applies`` limits the files the check looks at.
    """

    rule_id: str
    severity: str
    violates: Column | Callable[[], Column]
    applies: Column | Callable[[], Column] | None = None


def _resolve(c):
    return c() if callable(c) else c


DEFAULT_CHECKS = [
    FileCheck(
        "no_drop_table",
        "blocker",
        lambda: F.col("content").rlike(r"(?i)(?<![A-Za-z0-9_])DROP[ \t\r\n]+TABLE(?![A-Za-z0-9_])"),
        lambda: is_sql("path") & ~F.regexp_replace(file_name("path"), r"(?i)\.sql$", "").endswith("_RB"),
    ),
    FileCheck(
        "no_truncate",
        "critical",
        lambda: F.col("content").rlike(r"(?i)(?<![A-Za-z0-9_])TRUNCATE(?![A-Za-z0-9_])"),
        lambda: is_sql("path"),
    ),
]


def custom_checks(tree: DataFrame, checks: list[FileCheck], builtin: DataFrame | None = None) -> DataFrame:
    """Run user checks over every tree file and merge with built-in findings.

    Each check yields one row per file it applies to, passed or not, with the
    lint columns and a ``source`` naming where the finding came from.
    """
    # Every check looks at a file where it lies; only the outcomes are deduplicated.
    outcomes = [
        F.when(
            F.lit(True) if chk.applies is None else _resolve(chk.applies),
            F.struct(
                F.lit(chk.rule_id).alias("rule_id"), F.lit(chk.severity).alias("severity"),
                (~F.coalesce(_resolve(chk.violates), F.lit(False))).alias("passed"),
            ),
        )
        for chk in checks
    ]
    results = None
    if outcomes:
        files = tree.where(F.col("content").isNotNull()).select("repo_id", "path", F.array(*outcomes).alias("outcomes"))
        results = files.dropDuplicates(["repo_id", "path"]).select("repo_id", "path", F.explode("outcomes").alias("o")).where(
            F.col("o").isNotNull()
        ).select(
            "repo_id", "path", "o.rule_id", "o.severity",
            F.lit(None).cast("int").alias("line"), F.lit(None).cast("int").alias("col"),
            "o.passed", F.lit("custom").alias("source"),
        )
    if builtin is not None:
        tagged = builtin.withColumn("source", F.lit("builtin"))
        results = tagged if results is None else results.unionByName(tagged)
    return results
