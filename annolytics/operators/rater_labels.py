"""How a given rater would label a given post, from what the post says and who the rater is.

Words, demographics and the rater's id are items of one sparse vector, so new words, new
raters and unknown demographics are simply absent from it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annolytics.operators.classify import positive_probability
from annolytics.operators.demographics import ATTRIBUTES


def vote_items(attributes: list[str] = ATTRIBUTES) -> Column:
    """A row's distinct ``tokens``, its language, demographics and rater as named items; nulls give none."""
    named = [F.concat(F.lit(f"{c}="), F.col(c)) for c in ["lang", "annotator_id", *attributes]]
    words = F.transform(F.array_distinct("tokens"), lambda t: F.concat(F.lit("word="), t))
    return F.array_compact(F.concat(words, F.array(*named)))


def with_item_vector(rows: DataFrame) -> DataFrame:
    """Add ``features``: which items the row has."""
    return HashingTF(inputCol="items", outputCol="features", numFeatures=1 << 18, binary=True).transform(rows.withColumn("items", vote_items()))


def fit_rater_labels(votes: DataFrame, spread: float = 0.3) -> LogisticRegressionModel:
    """Logistic regression of ``label`` (yes or no) on the items of every vote.

    ``spread`` is the standard deviation that a single item's coefficient is expected to
    have; the smaller it is, the more votes an item needs to count.
    """
    train = with_item_vector(votes).select("features", (F.col("label") == "yes").cast("double").alias("label")).cache()
    try:
        penalty = 1 / (spread ** 2 * max(train.count(), 1))
        return LogisticRegression(regParam=penalty, standardization=False, maxIter=100).fit(train)
    finally:
        train.unpersist()


def predict_rater_labels(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``probability`` that their rater says yes to their post, and the likelier ``label``."""
    scored = positive_probability(model.transform(with_item_vector(rows.drop("label"))))
    return scored.drop("items", "features", "tokens", "probability").withColumnRenamed("p_yes", "probability").withColumn(
        "label", F.when(F.col("probability") >= 0.5, "yes").otherwise("no"))
