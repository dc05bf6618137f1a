"""Column helpers for repository-relative paths and the fixed layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a migration repository, relative to its root.
PROPERTIES_FILE = "src/main/resources/db/liquibase.properties"
SCHEMA_DIR = "src/main/resources/db/schema/"
MASTER_DIR = "src/main/resources/db/schema/master-changelog/"
INPUT_DIR = "src/main/resources/SQLInput/"
RULESET_FILE = "src/main/resources/Validator/RulesContracts/validation-rules.yaml"
BUILD_FILE = "pom.xml"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_ext(path: Column | str, ext: str) -> Column:
    """True when ``path`` ends in ``ext`` in any letter case."""
    return F.lower(col_(path)).endswith(ext.lower())


def is_sql(path: Column | str) -> Column:
    return has_ext(path, ".sql")


def is_xml(path: Column | str) -> Column:
    return has_ext(path, ".xml")


def walk_key(path: Column | str) -> Column:
    """Sort key giving directory-walk order.

    A walk visits a directory's entries by name, so ``a/x.sql`` comes before
    ``a.sql``. Comparing the ``/``-separated component lists element by element
    (shorter prefix first, strings in code point order) gives the same order.
    """
    return F.split(col_(path), "/")


def directory_of(path: Column | str) -> Column:
    """The path up to and including its last ``/`` (empty at the root)."""
    p = col_(path)
    return F.regexp_extract(p, r"^(.*/)", 1)


def file_name(path: Column | str) -> Column:
    return F.regexp_extract(col_(path), r"([^/]*)$", 1)


def directly_in(path: Column | str, folder: str) -> Column:
    """True when ``path`` is a file directly inside ``folder`` (ending in /)."""
    p = col_(path)
    return p.startswith(folder) & ~F.substring(p, len(folder) + 1, 1 << 30).contains("/")


def normalize_path(path: Column | str) -> Column:
    """Resolve ``\\``, ``.``, ``..`` and empty segments of a repo-relative path.

    A ``..`` that would climb above the root is kept, so the result then
    names no file of the tree.
    """
    p = F.regexp_replace(col_(path), r"\\", "/")
    parts = F.split(p, "/")
    resolved = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda acc, x: F.when((x == "") | (x == "."), acc)
        .when(
            (x == "..") & (F.size(acc) > 0) & (F.try_element_at(acc, F.lit(-1)) != ".."),
            F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))),
        )
        .otherwise(F.concat(acc, F.array(x))),
    )
    return F.array_join(resolved, "/")
