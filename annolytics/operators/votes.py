"""Consensus labels from panels of votes, and their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annolytics.operators.ordering import attach_totals


def majority_vote(ann: DataFrame, key: str = "text", label: str = "label", drop_ties: bool = True) -> DataFrame:
    """Majority label per ``key`` over all rows, repeats included.

    ``count_yes`` / ``count_no`` count rows whose lower-cased label is exactly
    ``yes`` / ``no``; ``annotator_count`` counts every row, null and other
    labels included.  Ties are dropped; ``agreement_ratio`` is the larger count
    over ``annotator_count``.  All aggregates combine map-side, so a post with
    a huge panel costs no more than a small one.
    """
    lab = F.lower(F.col(label))
    votes = ann.groupBy(F.col(key).alias(key)).agg(
        F.count_if(lab == "yes").alias("count_yes"),
        F.count_if(lab == "no").alias("count_no"),
        F.count(F.lit(1)).alias("annotator_count"),
    )
    if drop_ties:
        votes = votes.filter(F.col("count_yes") != F.col("count_no"))
    return votes.select(
        key,
        "count_yes",
        "count_no",
        "annotator_count",
        F.when(F.col("count_yes") > F.col("count_no"), "yes").otherwise("no").alias("final_label"),
        (F.greatest("count_yes", "count_no") / F.col("annotator_count")).alias("agreement_ratio"),
    )


def label_distribution(df: DataFrame, value_col: str, stage: str) -> DataFrame:
    """Count and share of each value of ``value_col`` (null a class of its own)."""
    counts = df.groupBy(F.col(value_col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    totals = counts.agg(F.sum("count").alias("_total"))
    return attach_totals(counts, totals).select(
        F.lit(stage).alias("stage"), "value", "count", (F.col("count") / F.col("_total")).alias("share")
    )


def agreement_summary(votes: DataFrame) -> DataFrame:
    """Posts, mean and median agreement per final label.

    The exact median keeps one counter per distinct ratio, and ratios of small
    panel counts take few distinct values.
    """
    return votes.groupBy("final_label").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("agreement_ratio").alias("mean_agreement"),
        F.median("agreement_ratio").alias("median_agreement"),
    )


def agreement_histogram(votes: DataFrame, bins: int = 20) -> DataFrame:
    """Posts per (final label, bin) with bins of width 1/bins; 1.0 joins the last bin.

    The bin is computed in integers (bins * larger count div panel size) so
    edge ratios such as 0.6 land in the right bin.
    """
    b = F.least(
        F.floor(F.col("count_max") * bins / F.col("annotator_count")).cast("int"), F.lit(bins - 1)
    )
    staged = votes.withColumn("count_max", F.greatest("count_yes", "count_no")).withColumn("_b", b)
    return staged.groupBy("final_label", "_b").agg(F.count(F.lit(1)).alias("posts")).select(
        "final_label", (F.col("_b") / F.lit(float(bins))).alias("bin_start"), "posts"
    )


def equal_width_histogram(df: DataFrame, measure_col: str, value_col: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal bins from each measure's min to max, left-closed.

    ``df`` is long: one row per (measure, value).  The maximum goes to the last
    bin; a measure with min = max has one bin.  Min and max come from one
    grouped aggregate with one row per measure.
    """
    vals = df.filter(F.col(value_col).isNotNull())
    bounds = vals.groupBy(measure_col).agg(F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi"))
    staged = vals.join(F.broadcast(bounds), measure_col)
    width = F.col("_hi") - F.col("_lo")
    raw = F.floor((F.col(value_col) - F.col("_lo")) * bins / width).cast("int") + 1
    b = F.when(width == 0, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counted = staged.withColumn("bin", b).groupBy(measure_col, "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("count"))
    start = F.when(
        F.col("_hi") == F.col("_lo"), F.col("_lo").cast("double")
    ).otherwise(F.col("_lo") + (F.col("bin") - 1) * (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    return counted.select(F.col(measure_col).alias("measure"), "bin", start.alias("bin_start"), "count")
