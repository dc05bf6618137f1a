"""Jobs over git history: ref depths and base-branch inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.functions.text import clean_value
from migrawatch.operators import lineage
from migrawatch.operators.registry import strip_remote
from migrawatch.sources.tables import read_table


def commit_ancestry_depth(spark: SparkSession, folder: str) -> DataFrame:
    """For every ref: commits in its history and its longest parent chain."""
    return lineage.ancestry_depth(read_table(spark, folder, "commits"), read_table(spark, folder, "git_refs"))


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    repos = read_table(spark, folder, "repos")
    explicit = F.nullif(clean_value("base_branch"), F.lit(""))
    up = F.nullif(clean_value("upstream"), F.lit(""))
    return repos.select("repo_id", explicit.alias("explicit"), up.alias("_up")).select(
        "repo_id", "explicit", F.nullif(strip_remote(F.col("_up")), F.lit("")).alias("upstream")
    )


def _nearest(spark: SparkSession, folder: str, repo_ids: DataFrame) -> DataFrame:
    return lineage.nearest_candidates(
        repo_ids, read_table(spark, folder, "commits"), read_table(spark, folder, "git_refs")
    )


def infer_base_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's base branch: explicit, else upstream, else nearest candidate."""
    reg = _registry(spark, folder)
    need = reg.where(F.col("explicit").isNull() & F.col("upstream").isNull()).select("repo_id")
    near = _nearest(spark, folder, need)
    joined = reg.join(near, "repo_id", "left")
    source = (
        F.when(F.col("explicit").isNotNull(), "explicit")
        .when(F.col("upstream").isNotNull(), "upstream")
        .when(F.col("branch").isNotNull(), "ancestry")
        .otherwise("none")
    )
    return joined.select(
        "repo_id",
        F.coalesce("explicit", "upstream", "branch").alias("branch"),
        source.alias("source"),
        F.when(source == "ancestry", F.col("distance")).cast("long").alias("distance"),
    )


def base_branch_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories whose configured base branch differs from their ancestry."""
    reg = _registry(spark, folder).where(F.col("explicit").isNotNull())
    near = _nearest(spark, folder, reg.select("repo_id"))
    return reg.join(near, "repo_id").where(F.col("explicit") != F.col("branch")).select(
        "repo_id", "explicit", F.col("branch").alias("inferred"), "distance"
    )
