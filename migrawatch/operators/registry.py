"""The repository registry: clean typed URLs and branches, classify, redact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrawatch.functions.text import clean_value, redact_credentials


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def strip_remote(upstream: Column) -> Column:
    """An upstream such as ``origin/develop`` without everything up to its first ``/``."""
    return F.when(upstream.contains("/"), F.expr("substring(_up, instr(_up, '/') + 1)")).otherwise(upstream)


def is_ssh_url(url: Column) -> Column:
    """``ssh://``, or scp-style: no ``://``, not a path, ``@`` before a later ``:``."""
    at = F.instr(url, "@")
    colon_after_at = F.locate(":", url, 1)
    scp = (
        ~url.contains("://")
        & ~url.startswith("/")
        & ~url.startswith(".")
        & (at > 0)
        & (colon_after_at > at)
    )
    return F.coalesce(url.startswith("ssh://") | scp, F.lit(False))


def clean_registry(repos: DataFrame) -> DataFrame:
    """``repo_id, url, base_branch, is_ssh, needs_token, display_url`` per repo."""
    url = F.coalesce(_nonempty(clean_value("repo_url")), _nonempty(clean_value("detected_url")))
    staged = repos.select(
        "repo_id",
        url.alias("url"),
        _nonempty(clean_value("base_branch")).alias("_bb"),
        _nonempty(clean_value("upstream")).alias("_up"),
    )
    branch = F.coalesce(F.col("_bb"), _nonempty(strip_remote(F.col("_up"))))
    ssh = is_ssh_url(F.col("url"))
    return staged.select(
        "repo_id",
        "url",
        branch.alias("base_branch"),
        ssh.alias("is_ssh"),
        (F.col("url").isNotNull() & ~ssh).alias("needs_token"),
        redact_credentials(F.col("url")).alias("display_url"),
    )
