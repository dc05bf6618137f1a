"""Rule sets: the rules that each repository's checker is configured with.

A rule set is a YAML file with a list ``rules`` of mappings that have an ``id`` and a
``severity``. Reading it needs the package PyYAML on the workers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from migrawatch.functions.paths import RULESET_FILE


def rules_of(text: str | None) -> list[dict]:
    """``id`` and ``severity`` of every rule with a text id; a malformed file has none."""
    import yaml

    if text is None:
        return []
    try:
        document = yaml.load(text, getattr(yaml, "CSafeLoader", yaml.SafeLoader))
    except (yaml.YAMLError, ValueError, TypeError, RecursionError):
        return []
    rules = document.get("rules") if isinstance(document, dict) else None
    plain = lambda value: value if isinstance(value, str) else None
    return [
        {"rule_id": rule["id"], "severity": plain(rule.get("severity"))}
        for rule in (rules if isinstance(rules, list) else [])
        if isinstance(rule, dict) and isinstance(rule.get("id"), str)
    ]


_RULE = T.StructType([T.StructField("rule_id", T.StringType()), T.StructField("severity", T.StringType())])


@pandas_udf(T.ArrayType(_RULE))
def _rules(content: pd.Series) -> pd.Series:
    return pd.Series([rules_of(None if pd.isna(text) else text) for text in content], dtype=object)


def listed_rules(tree: DataFrame, path: str = RULESET_FILE) -> DataFrame:
    """Distinct ``repo_id, rule_id, severity`` of all rule sets, severities in lower case."""
    rules = tree.where(F.col("path") == path).select("repo_id", F.explode(_rules("content")).alias("r"))
    return rules.select("repo_id", "r.rule_id", F.lower("r.severity").alias("severity")).distinct()


def rule_catalog(listed: DataFrame, violations: DataFrame) -> DataFrame:
    """One row per rule that a rule set lists or a report shows violated.

    ``violations`` has ``repo_id`` and ``rule_id``. Columns: ``rule_id``,
    ``listed_repos``, the distinct ``severities``, ``violating_repos`` and
    ``unlisted_repos``, those whose own rule set does not list the rule.
    """
    pairs = listed.select("repo_id", "rule_id").distinct().withColumn("listed", F.lit(True))
    violated = violations.where(F.col("rule_id").isNotNull()).select("repo_id", "rule_id").distinct()
    per_repo = pairs.join(violated.withColumn("violated", F.lit(True)), ["repo_id", "rule_id"], "full_outer")
    counts = per_repo.groupBy("rule_id").agg(
        F.count("listed").alias("listed_repos"),
        F.count("violated").alias("violating_repos"),
        F.count_if(F.col("listed").isNull()).alias("unlisted_repos"),
    )
    severities = listed.groupBy("rule_id").agg(F.sort_array(F.collect_set("severity")).alias("severities"))
    return counts.join(severities, "rule_id", "left").select(
        "rule_id", "listed_repos", F.coalesce("severities", F.array().cast("array<string>")).alias("severities"),
        "violating_repos", "unlisted_repos",
    )
