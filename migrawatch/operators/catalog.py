"""What a repository's scripts declare: scripts in walk order, schema, roles.

All operators take the ``repo_files`` table (``repo_id, origin, path,
content``) or a tree derived from it (``repo_id, path, content``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawatch.functions.paths import is_sql, walk_key
from migrawatch.operators.sequences import rank_by_sort

# Word characters are spelled out as ASCII so that accented letters never
# count as word characters, whatever the JVM's regex defaults.
_W = "A-Za-z0-9_"
_SP = r"[\t\n\f\r ]"

# CREATE SCHEMA [IF NOT EXISTS] name, name optionally double-quoted.
SCHEMA_PATTERN = (
    rf"(?i)CREATE{_SP}+SCHEMA{_SP}+(?:IF{_SP}+NOT{_SP}+EXISTS{_SP}+)?"
    rf"\"?([{_W}]+)\"?"
)

# GRANT ... TO role[, role ...] up to the next semicolon; the greedy run
# before TO makes the last TO of the statement count.
GRANT_PATTERN = (
    rf"(?i)GRANT(?![{_W}])[^;]*(?<![{_W}])TO{_SP}++"
    rf"([{_W}]++(?:{_SP}*+,{_SP}*+[{_W}]++)*+)"
)

# Roles that exist in every PostgreSQL database and are never created.
# PUBLIC is dropped in any letter case, the others only as written here.
BUILTIN_ROLES = [
    "pg_read_all_data",
    "pg_write_all_data",
    "pg_read_all_settings",
    "pg_read_all_stats",
    "pg_stat_scan_tables",
    "pg_signal_backend",
    "pg_monitor",
    "pg_database_owner",
]


def tree_of(repo_files: DataFrame) -> DataFrame:
    """The cloned tree: ``repo_id, path, content`` of origin ``tree`` rows."""
    return repo_files.where(F.col("origin") == "tree").select("repo_id", "path", "content")


def sql_scripts(tree: DataFrame) -> DataFrame:
    """Tree ``.sql`` files (any case) with text content."""
    return tree.where(is_sql("path") & F.col("content").isNotNull())


def scan_scripts(repo_files: DataFrame) -> DataFrame:
    """Every SQL file of every tree with its 1-based directory-walk rank.

    Repeated rows collapse; rows with null content are kept. The rank comes
    from a global sort of the narrow ``(repo_id, path)`` projection, so a
    repository with a large share of all files is spread over many tasks,
    and the content is joined back afterwards.
    """
    files = (
        tree_of(repo_files)
        .where(is_sql("path"))
        .dropDuplicates(["repo_id", "path"])
    )
    keys = files.select("repo_id", "path")
    ranked = rank_by_sort(keys, ["repo_id"], [walk_key("path")], "walk_rank")
    content = F.col("content")
    n_newlines = F.length(content) - F.length(F.replace(content, F.lit("\n"), F.lit("")))
    n_lines = (
        F.when(content.isNull(), F.lit(None))
        .when(F.length(content) == 0, F.lit(0))
        .otherwise(n_newlines + F.when(content.endswith("\n"), 0).otherwise(1))
    )
    return ranked.join(files, ["repo_id", "path"]).select(
        "repo_id",
        "path",
        F.col("walk_rank").cast("int"),
        n_lines.cast("int").alias("n_lines"),
        "content",
    )


def first_schema(tree: DataFrame) -> DataFrame:
    """The first ``CREATE SCHEMA`` of each repo in walk order, and its login.

    One row per repo with tree files. Candidates are matched per file and the
    first is picked with a partial-then-final ``min_by`` aggregate, so a
    huge repository never lands in one task and file bodies never shuffle.
    """
    repos = tree.select("repo_id").distinct()
    hits = (
        sql_scripts(tree)
        .select(
            "repo_id",
            "path",
            F.regexp_extract("content", SCHEMA_PATTERN, 1).alias("schema_name"),
            F.col("content").rlike(SCHEMA_PATTERN).alias("hit"),
        )
        .where("hit")
        .groupBy("repo_id")
        .agg(
            F.min_by(F.struct("path", "schema_name"), walk_key("path")).alias("first")
        )
        .select(
            "repo_id",
            F.col("first.schema_name").alias("schema_name"),
            F.concat(F.lit("lb_"), F.col("first.schema_name")).alias("login"),
            F.col("first.path").alias("path"),
        )
    )
    return repos.join(hits, "repo_id", "left")


def grant_roles(tree: DataFrame) -> DataFrame:
    """Distinct roles each repo grants to, without PUBLIC and built-in roles."""
    lists = sql_scripts(tree).select(
        "repo_id", F.explode(F.regexp_extract_all("content", F.lit(GRANT_PATTERN), 1)).alias("lst")
    )
    roles = lists.select("repo_id", F.explode(F.split("lst", ",")).alias("role")).select(
        "repo_id", F.regexp_replace("role", rf"^{_SP}+|{_SP}+$", "").alias("role")
    )
    return (
        roles.where(
            (F.col("role") != "")
            & (F.upper("role") != "PUBLIC")
            & ~F.col("role").isin(BUILTIN_ROLES)
        )
        .distinct()
    )


def required_roles(tree: DataFrame) -> DataFrame:
    """Roles that must exist before a repo's migrations run.

    The login role derived from the first schema (kind ``login``) and every
    granted role (kind ``granted``); a role that is both is a login.
    """
    logins = (
        first_schema(tree)
        .where(F.col("login").isNotNull())
        .select("repo_id", F.col("login").alias("role"), F.lit("login").alias("kind"))
    )
    granted = grant_roles(tree).select("repo_id", "role", F.lit("granted").alias("kind"))
    return (
        logins.unionByName(granted)
        .groupBy("repo_id", "role")
        .agg(F.max("kind").alias("kind"))
    )


_LIST = rf"[{_W}]+(?:{_SP}*,{_SP}*[{_W}]+)*"
# A statement that only grants roles to roles: GRANT list TO [GROUP] list.
ROLE_GRANT_PATTERN = rf"(?is)^GRANT{_SP}+({_LIST}){_SP}+TO{_SP}+(?:GROUP{_SP}+)?({_LIST})$"


def role_grants(tree: DataFrame) -> DataFrame:
    """``(repo_id, member, role)`` for every role-to-role grant statement."""
    stmts = sql_scripts(tree).dropDuplicates(["repo_id", "path"]).select(
        "repo_id", F.explode(F.split("content", ";")).alias("stmt")
    ).select("repo_id", F.regexp_replace("stmt", rf"^{_SP}+|{_SP}+$", "").alias("stmt"))
    grants = stmts.where(F.col("stmt").rlike(ROLE_GRANT_PATTERN)).select(
        "repo_id",
        F.split(F.regexp_extract("stmt", ROLE_GRANT_PATTERN, 1), rf"{_SP}*,{_SP}*").alias("roles"),
        F.split(F.regexp_extract("stmt", ROLE_GRANT_PATTERN, 2), rf"{_SP}*,{_SP}*").alias("members"),
    )
    return (
        grants.select("repo_id", F.explode("members").alias("member"), "roles")
        .select("repo_id", "member", F.explode("roles").alias("role"))
        .distinct()
    )


def role_closure(grants: DataFrame) -> DataFrame:
    """Transitive role membership with the least number of grants on a path.

    Breadth-first over the grant edges: round ``h`` adds the pairs first
    reached with ``h`` grants. The edges and each round's result are
    checkpointed to the shared checkpoint folder, so scripts are parsed once.
    """
    from migrawatch.session import cut_lineage

    grants = cut_lineage(grants)
    edges = grants.select("repo_id", F.col("member").alias("via"), F.col("role").alias("next"))
    reached = grants.select("repo_id", "member", "role", F.lit(1).alias("hops"))
    frontier = reached
    while True:
        step = (
            frontier.join(edges, (frontier.repo_id == edges.repo_id) & (frontier.role == edges.via))
            .select(frontier.repo_id, "member", F.col("next").alias("role"), (F.col("hops") + 1).alias("hops"))
            .join(reached.select("repo_id", "member", "role"), ["repo_id", "member", "role"], "left_anti")
            .groupBy("repo_id", "member", "role")
            .agg(F.min("hops").alias("hops"))
        )
        frontier = cut_lineage(step)
        if frontier.isEmpty():
            return reached
        reached = cut_lineage(reached.unionByName(frontier))
