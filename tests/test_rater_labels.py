"""Predicted labels of single raters: quality on dev votes, and rows that differ in nothing the model may use."""

from pyspark.sql import functions as F

from annolytics.operators import rater_labels


def test_unknown_raters_and_missing_demographics(spark):
    schema = "tokens array<string>, lang string, annotator_id string, gender string, age string, ethnicity string, education string, country string, label string"
    votes = [(["good"], "en", f"r{i}", "F", "old", None, None, "Spain", "yes" if i % 4 else "no") for i in range(20)]
    votes += [(["bad"], "en", f"r{i}", "M", "old", None, None, "Spain", "no") for i in range(20)]
    model = rater_labels.fit_rater_labels(spark.createDataFrame(votes, schema))
    asked = [(["good", "good"], "en", "new", None, None, None, None, None, "no"), (["good"], "en", "new", None, None, None, None, None, None),
             (["bad"], "en", "new", None, None, None, None, None, None), ([], None, None, None, None, None, None, None, None)]
    p = [r["probability"] for r in rater_labels.predict_rater_labels(model, spark.createDataFrame(asked, schema).coalesce(1)).collect()]
    assert p[0] == p[1] > p[2] and 0 <= p[3] <= 1
