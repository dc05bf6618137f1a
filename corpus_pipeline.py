"""Prepare the documents of a folder for training, stage by stage.

Toxic documents go, lines that many documents share are dropped, one document
of each near-duplicate group stays, documents that contain benchmark items go,
and the rest is packed into training sequences. Each stage is written to the
shared folder that ``spark.checkpoint.dir`` names and read back by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawatch.llm import contamination, lines, packing, simhash, toxicity
from migrawatch.llm.queries import labels_of, read
from migrawatch.session import use_checkpoint_folder

TOXIC_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents with a toxicity score of ``TOXIC_SCORE`` or more."""
    model = toxicity.train(docs, labels_of(spark, sf_dir, "toxic"))
    return toxicity.drop_toxic(docs, model, TOXIC_SCORE)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten or more documents hold; ``n_chars`` follows the text."""
    left = lines.deduplicate_lines(docs).drop("n_lines", "n_dropped")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, simhash.simhash_groups(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a window of a benchmark item."""
    return contamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every remaining document piece its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    use_checkpoint_folder(spark)
    root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{root}/corpus-{uuid.uuid4().hex}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
