"""Per-split rater bias features and their export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.operators import profiles
from annolytics.operators import raters as rt
from annolytics.plans.consensus import labelled_rows
from annolytics.plans.demographics import all_rows, codes, roster
from annolytics.session import cut_lineage, work_dir
from annolytics.sources.annotations import write_csv
from annolytics.functions.labels import exact_label_value
from annolytics.plans.consensus import train_rows


def _train_profile(spark, data_dir):
    rows = train_rows(spark, data_dir).withColumn("y", exact_label_value(F.col("label")))
    return profiles.rater_profile(rows, "annotator_id")


def demographic_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares positive rate from five demographic codes, for every rater, clipped to [0, 1]."""
    return rt.bias_model(codes(spark, data_dir), _train_profile(spark, data_dir))


def _knn(spark, data_dir):
    from annolytics.operators.demographics import demographic_codes

    people = cut_lineage(roster(spark, data_dir))
    c = cut_lineage(demographic_codes(people))
    pred = cut_lineage(rt.bias_model(c, _train_profile(spark, data_dir)))
    pos = people.select("annotator_id", "position")
    raters = c.join(pos, "annotator_id").join(pred, "annotator_id")
    return rt.knn_bias(raters), pred


def rater_knn_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean modelled rate of the four demographically nearest other raters, and the distance confidence."""
    knn, _ = _knn(spark, data_dir)
    return knn


def export_rater_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per (split, rater present in it): bias model, neighbour bias, confidence and label statistics.

    Label statistics come from the same split's labels; the unlabelled test
    split takes the rater's dev statistics.  One headered CSV file per split is
    written to ``out_dir``, by default a new folder in the shared one.
    """
    knn, pred = _knn(spark, data_dir)
    present = all_rows(spark, data_dir).select("split", "annotator_id").distinct()
    stats = profiles.rater_label_stats(labelled_rows(spark, data_dir), ["split", "annotator_id"])
    test_stats = stats.filter(F.col("split") == "dev").withColumn("split", F.lit("test"))
    stats = stats.unionByName(test_stats)
    out = present.join(pred, "annotator_id", "left").join(knn, "annotator_id", "left").join(stats, ["split", "annotator_id"], "left")
    out = cut_lineage(out.select("split", "annotator_id", "predicted_sexist_rate", "demographic_knn_bias", "bias_confidence",
                     "mean_label", "label_variance", "label_entropy"))
    write_csv(out.repartition("split"), out_dir or work_dir(spark, "rater-features"), partition_by=["split"])
    return out


def rater_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-split rater bias features."""
    return export_rater_features(spark, data_dir)
