"""Jobs preparing post features for modelling: correlation with the label,
constant columns, standardisation, a stratified split and SMOTE balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.operators import features as feat
from annolytics.operators import prep
from annolytics.plans.consensus import MAJORITY_VOTE_SQL, dev_rows, train_rows, train_votes
from annolytics.plans.post_features import (LENGTH_COLUMNS, LENGTH_FEATURES_SQL, SENTIMENT_SEQUENCE_SQL,
                                            SEQUENCE_COLUMNS, STYLE_COLUMNS, STYLE_FEATURES_SQL)
from annolytics.sources.lookups import sentiment_lexicon

FEATURE_COLUMNS = LENGTH_COLUMNS + STYLE_COLUMNS + SEQUENCE_COLUMNS


def text_features(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Length, style and sentiment-sequence features of distinct posts (column ``text``)."""
    return (
        feat.length_features(posts)
        .join(feat.style_features(posts), "text")
        .join(feat.sentiment_sequence(posts, lexicon), "text")
    )


def training_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voted training posts with ``y`` (1 for yes) and the feature columns."""
    v = train_votes(spark, data_dir).select("text", "final_label")
    rows = v.join(text_features(v.select("text"), sentiment_lexicon(spark, data_dir)), "text")
    return rows.withColumn("y", (F.col("final_label") == "yes").cast("int"))


def dev_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dev post texts with the feature columns."""
    posts = dev_rows(spark, data_dir).select("text").distinct()
    return posts.join(text_features(posts, sentiment_lexicon(spark, data_dir)), "text")


_FEATURE_ROWS_SQL = f"""
SELECT v.text, v.final_label, CASE WHEN v.final_label = 'yes' THEN 1 ELSE 0 END AS y, l.* EXCLUDE (text),
       s.* EXCLUDE (text), q.* EXCLUDE (text)
FROM ({MAJORITY_VOTE_SQL}) v JOIN ({LENGTH_FEATURES_SQL}) l USING (text) JOIN ({STYLE_FEATURES_SQL}) s USING (text)
JOIN ({SENTIMENT_SEQUENCE_SQL}) q USING (text)
"""

_UNPIVOT = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS)

FEATURE_CORRELATION_SQL = f"""
WITH f AS ({_FEATURE_ROWS_SQL}),
u AS (UNPIVOT (SELECT y, {_UNPIVOT} FROM f) ON {', '.join(FEATURE_COLUMNS)} INTO NAME feature VALUE x),
s AS (SELECT feature, COUNT(*) AS n, COVAR_SAMP(x, y) AS cv, STDDEV_SAMP(x) AS sx, STDDEV_SAMP(y) AS sy
      FROM u WHERE x IS NOT NULL AND NOT isnan(x) AND isfinite(x) GROUP BY feature),
r AS (SELECT feature, coalesce(CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN cv / (sx * sy) END, 0.0) AS r FROM s)
SELECT feature, r, CAST(ROW_NUMBER() OVER (ORDER BY round(abs(r), 12) DESC, feature) AS INTEGER) AS rank FROM r
"""


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each post feature with the majority label, ranked by magnitude."""
    return prep.feature_correlation(training_posts(spark, data_dir), FEATURE_COLUMNS, "y")


CONSTANT_FEATURES_SQL = f"""
WITH f AS ({_FEATURE_ROWS_SQL}),
u AS (UNPIVOT (SELECT {_UNPIVOT} FROM f) ON {', '.join(FEATURE_COLUMNS)} INTO NAME feature VALUE x),
s AS (SELECT feature, MIN(x) AS lo, MAX(x) AS hi FROM u WHERE x IS NOT NULL GROUP BY feature)
SELECT feature, lo AS value FROM s WHERE lo = hi
"""


def constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature columns constant over the training posts, dropped from every split."""
    return prep.constant_features(training_posts(spark, data_dir), FEATURE_COLUMNS)


def standardized_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Sanitised, training-standardised features of train (voted) and dev (distinct) posts."""
    train = prep.sanitize(training_posts(spark, data_dir), FEATURE_COLUMNS)
    dev = prep.sanitize(dev_posts(spark, data_dir), FEATURE_COLUMNS)
    scaler = prep.fit_scaler(train, FEATURE_COLUMNS)
    return prep.apply_scaler(train, scaler, FEATURE_COLUMNS), prep.apply_scaler(dev, scaler, FEATURE_COLUMNS)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of post features for train and dev posts with the training mean and deviation."""
    train, dev = standardized_rows(spark, data_dir)
    both = train.select("text", *FEATURE_COLUMNS).withColumn("split", F.lit("train")).unionByName(
        dev.select("text", *FEATURE_COLUMNS).withColumn("split", F.lit("dev"))
    )
    return prep.unpivot(both, FEATURE_COLUMNS, ["split", "text"], "feature", "z")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of training rows, stratified on the lower-cased label."""
    rows = train_rows(spark, data_dir)
    return prep.stratified_split(rows, "row_id", F.lower(F.col("label")), p=0.8, seed=42)


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voted training posts plus synthetic minority posts until both classes are equal."""
    rows = prep.sanitize(training_posts(spark, data_dir), FEATURE_COLUMNS)
    return prep.smote(rows, "text", FEATURE_COLUMNS, "final_label", k=5, seed=123)
