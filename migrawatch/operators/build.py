"""Build files: make the migration plugin carry the database driver dependency.

The edit is textual, so the rest of the file keeps its exact formatting, and
idempotent: a patched file is reported PRESENT the second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrawatch.functions.paths import BUILD_FILE


@dataclass(frozen=True)
class Coordinates:
    group: str
    artifact: str
    version: str = ""

    @classmethod
    def parse(cls, text: str) -> Coordinates:
        parts = text.split(":")
        return cls(parts[0], parts[1], parts[2] if len(parts) > 2 else "")


DEFAULT_PLUGIN = Coordinates.parse("dev.schemaflow:schemaflow-maven-plugin")
DEFAULT_DEPENDENCY = Coordinates.parse("dev.jdbc.pg:pg-jdbc:42.7.3")

_BLOCK = r"(?s)<plugin>.*?</plugin>"


def dependency_xml(dep: Coordinates, indent: str = "          ") -> str:
    inner = indent + "  "
    lines = [
        f"{indent}<dependency>",
        f"{inner}<groupId>{dep.group}</groupId>",
        f"{inner}<artifactId>{dep.artifact}</artifactId>",
    ]
    if dep.version:
        lines.append(f"{inner}<version>{dep.version}</version>")
    lines.append(f"{indent}</dependency>")
    return "\n".join(lines)


def _patch(content: Column, plugin: Coordinates, dep: Coordinates) -> tuple[Column, Column]:
    blocks = F.regexp_extract_all(content, F.lit(_BLOCK), 0)
    hit = F.array_position(
        F.transform(blocks, lambda b: b.contains(plugin.group) & b.contains(plugin.artifact)), True
    )
    # 1-based start of the chosen block: blocks are consecutive, non-overlapping
    # matches, so each one is the first occurrence of its text after the
    # previous one's end.
    def step(acc: Column, b: Column) -> Column:
        pos = acc["end"] + F.instr(F.substring(content, acc["end"], 1 << 30), b) - 1
        return F.struct(pos.alias("pos"), (pos + F.length(b)).alias("end"))

    start = F.aggregate(
        F.slice(blocks, 1, F.greatest(hit, F.lit(1)).cast("int")),
        F.struct(F.lit(0).alias("pos"), F.lit(1).alias("end")),
        step,
    )["pos"]
    block = F.try_element_at(blocks, F.greatest(hit, F.lit(1)).cast("int"))
    dep_open = F.instr(block, "<dependencies>")
    dep_close = F.instr(block, "</dependencies>")
    snippet = dependency_xml(dep)
    into_list = F.concat(
        F.substring(block, F.lit(1), dep_close - 1),
        F.lit(snippet + "\n        "),
        F.substring(block, dep_close, 1 << 30),
    )
    close_at = F.length(block) - len("</plugin>") + 1
    new_list = F.concat(
        F.substring(block, F.lit(1), close_at - 1),
        F.lit("        <dependencies>\n" + snippet + "\n        </dependencies>\n        "),
        F.substring(block, close_at, 1 << 30),
    )
    outcome = (
        F.when(content.isNull() | (hit == 0), "NO_PLUGIN")
        .when(block.contains(dep.group), "PRESENT")
        .when((dep_open > 0) & (dep_close == 0), "ERROR")
        .otherwise("INJECTED")
    )
    new_block = F.when(dep_open > 0, into_list).otherwise(new_list)
    patched = F.concat(
        F.substring(content, F.lit(1), start - 1), new_block, F.substring(content, start + F.length(block), 1 << 30)
    )
    return outcome, F.when(outcome == "INJECTED", patched).otherwise(content)


def patch_build_files(
    tree: DataFrame,
    plugin: Coordinates = DEFAULT_PLUGIN,
    dependency: Coordinates = DEFAULT_DEPENDENCY,
    path: str = BUILD_FILE,
) -> DataFrame:
    """``repo_id, outcome, patched`` for each repo's build file."""
    poms = (
        tree.where((F.col("path") == path) & F.col("content").isNotNull())
        .select("repo_id", "content")
        .dropDuplicates(["repo_id"])
    )
    outcome, patched = _patch(F.col("content"), plugin, dependency)
    return poms.select("repo_id", outcome.alias("outcome"), patched.alias("patched"))


def repatch(patched: DataFrame, plugin: Coordinates = DEFAULT_PLUGIN, dependency: Coordinates = DEFAULT_DEPENDENCY) -> DataFrame:
    """Apply the patch to already patched content (``repo_id, patched``)."""
    outcome, again = _patch(F.col("patched"), plugin, dependency)
    return patched.select("repo_id", outcome.alias("outcome"), again.alias("patched"))
