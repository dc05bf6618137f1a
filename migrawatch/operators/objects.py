"""What migration scripts create: tables with their columns.

Column lists nest and quote, which Spark's regular expressions cannot follow, so
one vectorised function reads a script's statements. Which scripts agree and how
many there are is Spark's work.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from migrawatch.functions.paths import file_name
from migrawatch.operators.lint import lint_inputs, mask

_PART = r'(?:"[^"]*"|[A-Za-z0-9_$]+)'
_TABLE = re.compile(
    rf"\bCREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?({_PART}(?:\s*\.\s*{_PART})*)\s*\(", re.I | re.A
)
_TOKEN = re.compile(r'"[^"]*"|[(),]')
_FIRST_WORD = re.compile(r'\s*((?:"[^"]*"|[^\s"(])+)')
# Words that open a table constraint, and words that end a column's type.
_NO_COLUMN = {"CONSTRAINT", "PRIMARY", "FOREIGN", "UNIQUE", "CHECK", "EXCLUDE", "LIKE"}
_AFTER_TYPE = re.compile(
    r"(?<![A-Za-z0-9_$])(?:NOT|NULL|DEFAULT|CONSTRAINT|PRIMARY|UNIQUE|REFERENCES|CHECK|COLLATE|GENERATED)(?![A-Za-z0-9_$])",
    re.I,
)


def plain_name(name: str) -> str:
    """Lower case outside double quotes; inside them only the quotes go."""
    parts = re.findall(r'"[^"]*"|[^"]+', name)
    return "".join(x[1:-1] if x[0] == '"' else re.sub(r"\s+", "", x).lower() for x in parts)


def list_items(text: str) -> list[str] | None:
    """The items of a list that starts behind its opening parenthesis; None if it never closes."""
    items, depth, start = [], 0, 0
    for token in _TOKEN.finditer(text):
        if token[0] == "(":
            depth += 1
        elif token[0] == ")" and depth:
            depth -= 1
        elif token[0] == ")" or token[0] == "," and not depth:
            items.append(text[start : token.start()])
            start = token.end()
            if token[0] == ")":
                return items
    return None


def created_columns(script: str) -> list[tuple[str, str, str]]:
    """``(table, column, type)`` of every column that a script's CREATE TABLE statements list."""
    found = []
    for statement in mask(script).split(";"):
        table = _TABLE.search(statement)
        for item in (list_items(statement[table.end() :]) or []) if table else []:
            word = _FIRST_WORD.match(item)
            if not word or word[1].upper() in _NO_COLUMN:
                continue
            kind = " ".join(_AFTER_TYPE.split(item[word.end() :], maxsplit=1)[0].upper().split())
            if kind:
                found.append((plain_name(table[1]), plain_name(word[1]), kind))
    return found


_COLUMN = T.StructType([T.StructField(name, T.StringType()) for name in ("table_name", "column_name", "data_type")])


@pandas_udf(T.ArrayType(_COLUMN))
def _columns(content: pd.Series) -> pd.Series:
    return content.map(lambda script: [dict(zip(_COLUMN.names, row)) for row in created_columns(script)])


def schema_catalog(tree: DataFrame) -> DataFrame:
    """Tables and columns that each repository's forward scripts create, with the number of scripts."""
    forward = ~F.regexp_replace(file_name("path"), r"(?i)\.sql$", "").endswith("_RB")
    scripts = lint_inputs(tree).where(forward & F.col("content").rlike(r"(?i)create\s+table"))
    columns = scripts.select("repo_id", "path", F.explode(_columns("content")).alias("c"))
    return columns.groupBy("repo_id", "c.table_name", "c.column_name", "c.data_type").agg(
        F.countDistinct("path").alias("scripts")
    )
