"""Jobs that apply each operator to the corpus tables of a folder.

Every job reads whole tables and returns one row per document (or piece), with
digests in place of texts so that results stay small and comparable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.llm import (
    alignment,
    contamination,
    language,
    lines,
    mixing,
    packing,
    quality,
    repeats,
    rules,
    search,
    secrets,
    simhash,
)
from migrawatch.llm import toxicity as toxicity_model
from migrawatch.llm.samples import fold


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(read(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document come from benchmark items, and which items."""
    found = contamination.find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("ranges") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"))


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document many others share, and a digest of what stays."""
    left = lines.deduplicate_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def labels_of(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return read(spark, folder, "labels").select("doc_id", F.col(column).alias("label"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out for tests."""
    docs = read(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = toxicity_model.train(docs, labels_of(spark, folder, "toxic").where(~held_out))
    return toxicity_model.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of what stays."""
    left = repeats.remove_repeats(read(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out for tests."""
    docs = read(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    weights = quality.train(docs, labels_of(spark, folder, "quality").where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), quality.quality_score(spark, weights, docs["text"]).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the known languages is held out for tests."""
    docs = read(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    models = language.train(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.language_of(spark, models, docs["text"]).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.doubtful")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = rules.apply_rules(read(spark, folder, "documents"), labels_of(spark, folder, "quality"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the plain ones, and spans of all."""
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("plain", lambda s: s.kind == kind)).cast("long")
    return secrets.scan_documents(read(spark, folder, "documents")).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS],
        F.sha2(joined("plain"), 256).alias("base_sha256"),
        joined("all").alias("spans"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mix_sources(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, with a digest of the groups."""
    digest = F.coalesce(F.sha2("groups", 256), F.lit(""))
    aligned = alignment.align_documents(read(spark, folder, "documents"), groups=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")
