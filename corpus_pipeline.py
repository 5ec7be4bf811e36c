"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows the one before it
kept.  Its result is written as Parquet to the shared folder and read again, so a
lost executor costs no more than the stage that runs.  All but the last return the
columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.llm import exact, near, packing, quality, secrets
from annolytics.llm.text import documents
from annolytics.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the line rules reject; the others lose their failing lines."""
    judged = quality.clean_lines(docs.withColumn("__text", F.col("text"))).filter("kept")
    judged = judged.withColumn("text", F.when(F.col("lost_share") > 0, F.col("cleaned")).otherwise(F.col("__text")))
    if "n_chars" in docs.columns:
        judged = judged.withColumn("n_chars", F.when(F.col("lost_share") > 0, F.char_length("text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return judged.select(docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.mark_copies(docs).filter("kept").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near.drop_near_copies(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets that look live; widely copied examples stay.

    Holders are counted over the documents as they came: deduplication leaves one copy of
    a page and so a single holder of the example keys in it.
    """
    return secrets.redact(docs, owners_from=documents(spark, data_dir))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack into sequences; TOKENIZER_DIR names the folder of vocabularies."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scans", secret_scans),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``: the packed pieces."""
    docs = documents(spark, data_dir)
    folder = work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
