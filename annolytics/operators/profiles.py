"""Per-rater and per-item profiles, workloads, dense ids and split summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annolytics.functions.stats import binary_entropy
from annolytics.operators.ordering import ordinal_ids
from annolytics.session import cut_lineage


def label_profile(df: DataFrame, key: str, value_col: str = "y") -> DataFrame:
    """Count, mean and sample variance of a 0/1 column per ``key``, null values left out."""
    kept = df.filter(F.col(value_col).isNotNull())
    return kept.groupBy(key).agg(
        F.count(F.lit(1)).alias("annotations"),
        F.avg(F.col(value_col).cast("double")).alias("mean"),
        F.var_samp(F.col(value_col).cast("double")).alias("label_variance"),
    )


def rater_profile(df: DataFrame, rater: str = "annotator_id", value_col: str = "y") -> DataFrame:
    """Annotation count, positive rate and label variance per rater."""
    prof = label_profile(df, rater, value_col)
    return prof.select(rater, "annotations", F.col("mean").alias("positive_rate"), "label_variance")


def item_profile(df: DataFrame, item: str = "id_exist", value_col: str = "y") -> DataFrame:
    """Count, mean label, variance and difficulty = |0.5 - mean| per item.

    Difficulty is highest for unanimous items, as the name is used in the
    exploration plots it feeds.
    """
    prof = label_profile(df, item, value_col)
    return prof.select(
        item,
        "annotations",
        F.col("mean").alias("mean_label"),
        "label_variance",
        F.abs(F.lit(0.5) - F.col("mean")).alias("difficulty"),
    )


def rater_label_stats(df: DataFrame, keys: list[str], value_col: str = "y") -> DataFrame:
    """Mean label, sample variance and binary entropy per ``keys`` (for example split and rater)."""
    kept = df.filter(F.col(value_col).isNotNull())
    stats = kept.groupBy(*keys).agg(
        F.avg(F.col(value_col).cast("double")).alias("mean_label"),
        F.var_samp(F.col(value_col).cast("double")).alias("label_variance"),
    )
    return stats.withColumn("label_entropy", binary_entropy(F.col("mean_label")))


def rater_workload(df: DataFrame, rater: str = "annotator_id") -> DataFrame:
    """Every row with ``n_labeled``, the number of rows of its rater.

    Counts are aggregated map-side to one row per rater and joined back, so a
    rater holding a large share of the rows never lands in one task; adaptive
    execution broadcasts the per-rater counts once their size is known.
    """
    counts = df.groupBy(rater).agg(F.count(F.lit(1)).alias("n_labeled"))
    return df.join(counts, df[rater].eqNullSafe(counts[rater]), "left").drop(counts[rater])


def dense_ids(df: DataFrame, key: str, order_col: str = "row_id", kind: str | None = None) -> DataFrame:
    """Dense codes 1..n of the distinct ``key`` values by first appearance (smallest ``order_col``).

    Numbering reads its input several times, so the first appearances are stored once.
    """
    firsts = cut_lineage(df.groupBy(F.col(key).alias("key")).agg(F.min(order_col).alias("first_row_id")))
    numbered = ordinal_ids(firsts, ["first_row_id", "key"], "dense_id", bucket_col="first_row_id")
    cols = [F.col("key"), "first_row_id", "dense_id"]
    if kind is not None:
        cols = [F.lit(kind).alias("kind")] + cols
    return numbered.select(*cols)


def dataset_summary(df: DataFrame, split: str, n_columns: int, rater: str, item: str, value_col: str) -> DataFrame:
    """Rows, columns, raters, posts, positive rate and sparsity of one split.

    sparsity = 1 - distinct (rater, item) pairs / (raters * items).  Distinct
    counts are exact.
    """
    pairs = df.select(rater, item).distinct().agg(F.count(F.lit(1)).alias("_pairs"))
    base = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(rater).alias("raters"),
        F.count_distinct(item).alias("posts"),
        F.avg(F.col(value_col).cast("double")).alias("positive_rate"),
    )
    joined = base.withColumn("_one", F.lit(1)).join(pairs.withColumn("_one", F.lit(1)), "_one")
    return joined.select(
        F.lit(split).alias("split"),
        "rows",
        F.lit(n_columns).cast("long").alias("columns"),
        "raters",
        "posts",
        "positive_rate",
        (F.lit(1.0) - F.try_divide(F.col("_pairs").cast("double"), F.col("raters").cast("double") * F.col("posts"))).alias(
            "sparsity"
        ),
    )
