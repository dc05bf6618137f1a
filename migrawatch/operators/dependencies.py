"""What migration scripts create, use and drop, and where that does not add up.

One vectorised function reads the statements of a script into short lists of
names. Comparing scripts with each other is left to Spark's joins.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from migrawatch.functions.paths import INPUT_DIR, is_sql
from migrawatch.operators.lint import mask
from migrawatch.operators.naming import classify_names, pair_rollbacks
from migrawatch.operators.objects import list_items, plain_name
from migrawatch.session import store_step

_PART = r'(?:"[^"]*"|[A-Za-z0-9_$]+)'
_NAME = rf"({_PART}(?:\s*\.\s*{_PART})*)"
_KIND = "(TABLE|INDEX|VIEW|SEQUENCE|FUNCTION|TYPE|SCHEMA)"
_NEW = r"(?:IF\s+NOT\s+EXISTS\s+)?+"
_OLD = r"(?:IF\s+EXISTS\s+)?+(?:ONLY\s+)?+"


def _pattern(text: str) -> re.Pattern:
    return re.compile(text, re.I | re.A)


_CREATE = _pattern(rf"\s*CREATE\s+(?:OR\s+REPLACE\s+|UNIQUE\s+)?{_KIND}\s+(?:CONCURRENTLY\s+)?+{_NEW}{_NAME}")
_INDEX = _pattern(
    rf"\s*CREATE\s+(?:UNIQUE\s+)?INDEX\b\s*(?:CONCURRENTLY\s+)?+{_NEW}(?:(?!ON\b){_NAME}\s*)?+ON\s+{_OLD}{_NAME}"
)
_DROP = _pattern(rf"\s*DROP\s+{_KIND}\s+(?:CONCURRENTLY\s+)?+(?:IF\s+EXISTS\s+)?+")
_LISTED = _pattern(rf"\s*{_NAME}")
_CASCADE = _pattern(r"\bCASCADE\s*$")
_USE = _pattern(rf"\s*(?:ALTER\s+TABLE|INSERT\s+INTO|UPDATE|DELETE\s+FROM)\s+{_OLD}{_NAME}")
_NEW_TABLE = _pattern(rf"\s*CREATE\s+TABLE\s+{_NEW}{_NAME}")
_TABLE_CHANGE = _pattern(r"\s*(?:CREATE|ALTER)\s+TABLE\b")
# Quoted names are read as a whole, so that words inside them do not count.
_REFERENCE = _pattern(rf'"[^"]*"|\bREFERENCES\s+{_OLD}{_NAME}')


def _schema(name: str) -> str:
    return name.rpartition(".")[0]


def _removed_by(kind: str, name: str, table: str | None) -> list[str]:
    """The drops that remove an object: its own, its table's and its schema's."""
    keys = [f"{kind} {name}"]
    schema = _schema(name)
    if table is not None:
        schema = _schema(table)
        # Without a schema of its table, an index is found under any.
        keys += [f"INDEX {schema or '*'}.{name}", f"TABLE {table}"]
    return keys + [f"CASCADE {schema}"] if schema else keys


def _drops(statement: str) -> list[str]:
    """What a DROP statement removes, in the terms of :func:`_removed_by`."""
    start = _DROP.match(statement)
    if not start:
        return []
    kind, rest = start[1].upper(), statement[start.end() :]
    names = [plain_name(m[1]) for item in list_items(rest + ")") or [] if (m := _LISTED.match(item))]
    found = [f"{kind} {name}" for name in names]
    if kind == "INDEX":
        found += [f"INDEX *.{name.rpartition('.')[2]}" for name in names if "." in name]
    if kind == "SCHEMA" and _CASCADE.search(rest):
        found += [f"CASCADE {name}" for name in names]
    return found


def created_and_dropped(script: str) -> tuple[list[tuple[str, str, list[str]]], list[str]]:
    """Objects that a script leaves behind, each with the drops that would remove it, and its own drops."""
    created: dict[tuple[str, str], tuple[int, list[str]]] = {}
    dropped: dict[str, int] = {}
    for number, statement in enumerate(mask(script).split(";")):
        dropped |= dict.fromkeys(_drops(statement), number)
        made = _CREATE.match(statement)
        if not made:
            continue
        kind, name, table = made[1].upper(), made[2], None
        if kind == "INDEX":
            index = _INDEX.match(statement)
            if not index or not index[1]:
                continue
            name, table = index[1], plain_name(index[2])
        name = plain_name(name)
        created[kind, name] = number, _removed_by(kind, name, table)
    left = [
        (kind, name, keys) for (kind, name), (number, keys) in created.items()
        if all(dropped.get(key, -1) < number for key in keys)
    ]
    return left, list(dropped)


def created_and_used_tables(script: str) -> tuple[list[str], list[str]]:
    """Distinct tables that a script creates, and those that it needs."""
    created, used = {}, {}
    for statement in mask(script).split(";"):
        if table := _NEW_TABLE.match(statement):
            created[plain_name(table[1])] = True
        if table := _USE.match(statement):
            used[plain_name(table[1])] = True
        if index := _INDEX.match(statement):
            used[plain_name(index[2])] = True
        if _TABLE_CHANGE.match(statement):
            used |= {plain_name(m[1]): True for m in _REFERENCE.finditer(statement) if m[1]}
    return list(created), list(used)


_NAMES = T.ArrayType(T.StringType())
_OBJECT = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("object_name", T.StringType()), T.StructField("keys", _NAMES)]
)


@pandas_udf(T.StructType([T.StructField("created", T.ArrayType(_OBJECT)), T.StructField("dropped", _NAMES)]))
def _objects(content: pd.Series) -> pd.DataFrame:
    found = [created_and_dropped(script) for script in content]
    return pd.DataFrame({
        "created": [[dict(zip(_OBJECT.names, row)) for row in created] for created, _ in found],
        "dropped": [dropped for _, dropped in found],
    })


@pandas_udf(T.StructType([T.StructField("created", _NAMES), T.StructField("used", _NAMES)]))
def _tables(content: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([created_and_used_tables(script) for script in content], columns=["created", "used"])


def _read_scripts(tree: DataFrame, read, input_dir: str) -> DataFrame:
    """``repo_id``, ``path`` and what ``read`` finds in each script; stored, so each is read once."""
    scripts = tree.where(F.col("path").startswith(input_dir) & is_sql("path") & F.col("content").isNotNull())
    return store_step(scripts.select("repo_id", "path", read("content").alias("found")).dropDuplicates(["repo_id", "path"]))


def rollback_leftovers(repo_files: DataFrame, input_dir: str = INPUT_DIR) -> DataFrame:
    """Objects that a forward script creates and that its rollback does not drop.

    A script without a rollback leaves all its objects. A dropped table takes
    its indexes along, a schema dropped with CASCADE everything named in it.
    """
    tree = repo_files.where(F.col("origin") == "tree")
    scripts = _read_scripts(tree, _objects, input_dir)
    forwards = pair_rollbacks(repo_files, input_dir).where(F.col("role") == "forward").select(
        "repo_id", "path", F.col("partner").alias("rollback_path")
    )
    created = (
        scripts.select("repo_id", "path", F.explode("found.created").alias("o"))
        .join(forwards, ["repo_id", "path"])
        .select("repo_id", "path", "o.kind", "o.object_name", "rollback_path", F.explode("o.keys").alias("key"))
    )
    dropped = scripts.select(
        "repo_id", F.col("path").alias("rollback_path"), F.explode("found.dropped").alias("key"), F.lit(True).alias("gone")
    )
    return (
        created.join(dropped, ["repo_id", "rollback_path", "key"], "left")
        .groupBy("repo_id", "path", "kind", "object_name", "rollback_path")
        .agg(F.count("gone").alias("drops"))
        .where("drops = 0")
        .select("repo_id", "path", "kind", "object_name", "rollback_path")
    )


def script_order_problems(tree: DataFrame, input_dir: str = INPUT_DIR) -> DataFrame:
    """Tables that a script needs although none creates them (MISSING) or only later ones do (LATE).

    Scripts run in the order of their numbers. A script whose name breaks the
    convention has none, so nothing is called late because of it.
    """
    named = classify_names(tree.withColumn("origin", F.lit("tree")), input_dir)
    numbers = named.where(~F.col("stem").endswith("_RB")).select(
        "repo_id", "path", F.when(F.col("role") == "forward", F.substring("stem", 2, 4).cast("int")).alias("number")
    )
    scripts = _read_scripts(tree, _tables, input_dir).join(numbers, ["repo_id", "path"])
    creators = (
        scripts.select("repo_id", "path", "number", F.explode("found.created").alias("table_name"))
        .groupBy("repo_id", "table_name")
        .agg(F.min(F.struct("number", "path")).alias("first"), F.bool_or(F.col("number").isNull()).alias("unsure"))
    )
    used = scripts.select("repo_id", "path", "number", F.explode("found.used").alias("table_name"))
    late = ~F.col("unsure") & (F.col("first.number") > F.col("number"))
    problem = F.when(F.col("first").isNull(), "MISSING").when(late, "LATE")
    return (
        used.join(creators, ["repo_id", "table_name"], "left")
        .withColumn("problem", problem)
        .where("problem IS NOT NULL")
        .select("repo_id", "path", "table_name", "problem", F.col("first.path").alias("creator"))
    )
