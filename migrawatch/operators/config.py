"""Properties files: parse into line rows, detect the engine, patch coordinates.

The properties dialect is deliberately small: entries split at the first
``=``, both sides trimmed, no escapes, no ``:`` separators, no continuation
lines. Comments (``#``, ``!``), blank lines and lines without ``=`` are kept
as raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from migrawatch.functions.paths import PROPERTIES_FILE
from migrawatch.functions.text import REDACTED, scrub, trim_ws


def properties_files(tree: DataFrame, path: str = PROPERTIES_FILE) -> DataFrame:
    """One ``(repo_id, content)`` row per repo holding the properties file."""
    return (
        tree.where((F.col("path") == path) & F.col("content").isNotNull())
        .select("repo_id", "content")
        .dropDuplicates(["repo_id"])
    )


def read_config(files: DataFrame) -> DataFrame:
    """Ordered line rows ``repo_id, line_no, raw, key, value`` of each file.

    Content splits at ``\\n``; the empty piece after a final newline is not a
    line and a trailing ``\\r`` stays part of its line.
    """
    pieces = files.select(
        "repo_id", F.posexplode(F.split(F.col("content"), "\n", -1)).alias("pos", "raw"),
        F.size(F.split(F.col("content"), "\n", -1)).alias("n"),
    )
    lines = pieces.where(~((F.col("pos") == F.col("n") - 1) & (F.col("raw") == "")))
    text = trim_ws(F.col("raw"))
    is_entry = (text != "") & ~text.startswith("#") & ~text.startswith("!") & text.contains("=")
    eq = F.instr(F.col("raw"), "=")
    key = trim_ws(F.substring(F.col("raw"), F.lit(1), eq - 1))
    value = trim_ws(F.expr("substring(raw, instr(raw, '=') + 1)"))
    return lines.select(
        "repo_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "raw",
        F.when(is_entry, key).alias("key"),
        F.when(is_entry, value).alias("value"),
    )


def entries(config_lines: DataFrame) -> DataFrame:
    return config_lines.where(F.col("key").isNotNull())


URL_KINDS = [
    ("postgres", ["jdbc:postgresql"]),
    ("oracle", ["jdbc:oracle"]),
    ("snowflake", ["jdbc:snowflake", "snowflakecomputing.com"]),
]
DRIVER_KINDS = [("postgres", ["postgresql"]), ("oracle", ["oracle"]), ("snowflake", ["snowflake"])]


def _kind(value, kinds):
    expr = None
    for name, needles in kinds:
        cond = None
        for n in needles:
            c = value.contains(n)
            cond = c if cond is None else cond | c
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("none")


def classify_engine(repo_ids: DataFrame, files: DataFrame, config_lines: DataFrame) -> DataFrame:
    """Engine of each repo from its ``url`` and ``driver``; the last duplicate wins."""
    props = (
        entries(config_lines)
        .groupBy("repo_id")
        .agg(
            F.max_by(F.col("value"), F.when(F.col("key") == "url", F.col("line_no"))).alias("url"),
            F.max_by(F.col("value"), F.when(F.col("key") == "driver", F.col("line_no"))).alias("driver"),
        )
    )
    has_file = files.select("repo_id").withColumn("has_file", F.lit(True))
    joined = repo_ids.join(has_file, "repo_id", "left").join(props, "repo_id", "left")
    url = F.lower(F.coalesce(F.col("url"), F.lit("")))
    driver = F.lower(F.coalesce(F.col("driver"), F.lit("")))
    url_kind, driver_kind = _kind(url, URL_KINDS), _kind(driver, DRIVER_KINDS)
    staged = joined.select("repo_id", "has_file", url_kind.alias("url_kind"), driver_kind.alias("driver_kind"))
    u, d = F.col("url_kind"), F.col("driver_kind")
    engine = (
        F.when(F.col("has_file").isNull(), "NO_PROPERTIES")
        .when((u == "oracle") & (d == "postgres"), "AMBIGUOUS")
        .when((u == "snowflake") | (d == "snowflake"), "SNOWFLAKE")
        .when((u == "oracle") | (d == "oracle"), "ORACLE")
        .when((u == "postgres") | (d == "postgres"), "POSTGRES")
        .otherwise("UNRECOGNISED")
    )
    return staged.select(
        "repo_id", "url_kind", "driver_kind", engine.alias("engine"), (engine == "POSTGRES").alias("accepted")
    )


def duplicate_keys(config_lines: DataFrame) -> DataFrame:
    """Keys defined more than once, with first and last line and whether values differ."""
    return (
        entries(config_lines)
        .groupBy("repo_id", "key")
        .agg(
            F.count(F.lit(1)).cast("int").alias("entries"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.min_by("value", "line_no").alias("_first"),
            F.max_by("value", "line_no").alias("_last"),
        )
        .where(F.col("entries") >= 2)
        .select(
            "repo_id", "key", "entries", "first_line", "last_line",
            (F.col("_first") != F.col("_last")).alias("values_differ"),
        )
    )


CREDENTIAL_WORDS = ["password", "secret", "token"]


def plaintext_credentials(config_lines: DataFrame) -> DataFrame:
    """Entries holding a non-empty credential; only the value's length is shown."""
    lk = F.lower(F.col("key"))
    is_cred = None
    for w in CREDENTIAL_WORDS:
        c = lk.contains(w)
        is_cred = c if is_cred is None else is_cred | c
    return entries(config_lines).where(is_cred & (F.col("value") != "")).select(
        "repo_id", "line_no", "key", F.length("value").cast("int").alias("value_length")
    )


def engine_census(engines: DataFrame) -> DataFrame:
    """Repos per engine outcome and their share of all classified repos."""
    per = engines.groupBy("engine").agg(F.countDistinct("repo_id").alias("repos"))
    total = engines.select("repo_id").distinct().count()
    return per.select(
        "engine", F.col("repos").cast("long"), (F.col("repos") / F.lit(max(total, 1))).alias("share")
    )


PATCH_KEYS = ["url", "username", "password", "driver"]


def coordinates(runs: DataFrame, driver_class: str = "org.postgresql.Driver") -> DataFrame:
    """The four new values per run, in patch order."""
    use_alias = F.coalesce(F.col("alias_host"), F.lit("")) != ""
    host = F.when(use_alias, F.col("alias_host")).otherwise(F.col("db_host"))
    port = F.when(use_alias, F.col("alias_port")).otherwise(F.col("db_port"))
    url = F.format_string("jdbc:postgresql://%s:%s/%s", host, port.cast("string"), F.col("db_name"))
    values = F.array(
        *[
            F.struct(F.lit(i + 1).alias("ord"), F.lit(k).alias("key"), v.alias("after"))
            for i, (k, v) in enumerate(
                zip(PATCH_KEYS, [url, F.col("db_user"), F.col("db_password"), F.lit(driver_class)])
            )
        ]
    )
    return runs.select("run_id", "repo_id", "secrets", F.inline(values))


def _key_changes(runs: DataFrame, files: DataFrame, config_lines: DataFrame) -> DataFrame:
    """Each run's four keys with the plain value before and after patching."""
    firsts = (
        entries(config_lines)
        .where(F.col("key").isin(PATCH_KEYS))
        .groupBy("repo_id", "key")
        .agg(F.min_by("value", "line_no").alias("before"))
    )
    coords = coordinates(runs).join(files.select("repo_id"), "repo_id", "left_semi")
    return coords.join(firsts, ["repo_id", "key"], "left").withColumn("before", F.coalesce("before", F.lit("")))


def patch_log(runs: DataFrame, files: DataFrame, config_lines: DataFrame) -> DataFrame:
    """Each run's four keys with their value before and after, masked.

    Passwords show as ``[REDACTED]`` on both sides; other values have every
    run secret of at least 8 bytes replaced, in list order.
    """
    is_pw = F.col("key") == "password"
    shown = lambda value: F.when(is_pw, F.lit(REDACTED)).otherwise(scrub(value, "secrets", min_bytes=8))
    return _key_changes(runs, files, config_lines).select(
        "run_id", F.col("ord").cast("int"), "key", shown("before").alias("before"), shown("after").alias("after")
    )


def changed_keys(runs: DataFrame, files: DataFrame, config_lines: DataFrame) -> DataFrame:
    """``repo_id, run_id, changed_keys``: how many of the four keys get another value."""
    differs = F.count_if(~F.col("before").eqNullSafe(F.coalesce("after", F.lit(""))))
    return _key_changes(runs, files, config_lines).groupBy("repo_id", "run_id").agg(
        differs.cast("int").alias("changed_keys")
    )


def patched_files(runs: DataFrame, files: DataFrame, config_lines: DataFrame) -> DataFrame:
    """Each run's rewritten properties file.

    The first entry of each patched key becomes ``key=value``, other lines
    are kept, missing keys are appended in patch order and every line ends
    in a newline. Patching the result again changes nothing.
    """
    coords = (
        coordinates(runs)
        .join(files.select("repo_id"), "repo_id", "left_semi")
        .select("run_id", "repo_id", "ord", "key", "after")
    )
    lines = config_lines.withColumn(
        "_first",
        F.col("line_no") == F.min("line_no").over(Window.partitionBy("repo_id", "key")),
    )
    return _render(coords, lines)


def _render(coords: DataFrame, lines: DataFrame) -> DataFrame:
    keyed = lines.where(F.col("key").isNotNull() & F.col("_first") & F.col("key").isin(PATCH_KEYS))
    runs_of_repo = coords.select("run_id", "repo_id").distinct()
    all_lines = runs_of_repo.join(lines.select("repo_id", "line_no", "raw", "key", "_first"), "repo_id")
    replaced = all_lines.join(
        coords.select("run_id", "key", "after"), ["run_id", "key"], "left"
    ).select(
        "run_id",
        "line_no",
        F.when(
            F.col("_first") & F.col("after").isNotNull(), F.concat_ws("=", F.col("key"), F.col("after"))
        ).otherwise(F.col("raw")).alias("text"),
    )
    present = keyed.select("repo_id", "key").distinct()
    appended = (
        coords.join(present, ["repo_id", "key"], "left_anti")
        .select("run_id", (F.lit(1 << 30) + F.col("ord")).alias("line_no"), F.concat_ws("=", "key", "after").alias("text"))
    )
    body = replaced.unionByName(appended)
    return body.groupBy("run_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda s: F.concat(s["text"], F.lit("\n"))
            ),
            "",
        ).alias("content")
    )
