"""Jobs on consensus labels, label distributions and rater / post profiles.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the annotation
exports as Parquet tables, and returns a DataFrame.  The SQL constants state
the same results over the raw tables for DuckDB and serve as tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.functions.labels import exact_label_value, folded_label_value
from annolytics.operators import profiles, votes
from annolytics.sources.annotations import raw_split, read_table


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training annotations with canonical names and the label as exported."""
    return raw_split(spark, data_dir, "train")


def dev_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_split(spark, data_dir, "dev")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_split(spark, data_dir, "test")


def train_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return votes.majority_vote(train_rows(spark, data_dir), key="text")


# -- majority votes ---------------------------------------------------------------

MAJORITY_VOTE_SQL = """
WITH v AS (
  SELECT tweet AS text,
         CAST(SUM(CASE WHEN lower(label_task1_1) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS count_yes,
         CAST(SUM(CASE WHEN lower(label_task1_1) = 'no' THEN 1 ELSE 0 END) AS BIGINT) AS count_no,
         CAST(COUNT(*) AS BIGINT) AS annotator_count
  FROM tweet_annotations GROUP BY tweet)
SELECT text, count_yes, count_no, annotator_count,
       CASE WHEN count_yes > count_no THEN 'yes' ELSE 'no' END AS final_label,
       greatest(count_yes, count_no) / annotator_count AS agreement_ratio
FROM v WHERE count_yes <> count_no
"""

DEV_MAJORITY_VOTE_SQL = MAJORITY_VOTE_SQL.replace("label_task1_1", "sexist").replace("tweet_annotations", "dev_annotations")


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority label per distinct training post text; tied posts dropped."""
    return train_votes(spark, data_dir)


def dev_majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority label per distinct dev post text: the truth for dev evaluations."""
    return votes.majority_vote(dev_rows(spark, data_dir), key="text")


LABEL_DISTRIBUTION_SQL = f"""
WITH raw AS (SELECT lower(label_task1_1) AS value, CAST(COUNT(*) AS BIGINT) AS count
             FROM tweet_annotations GROUP BY 1),
voted AS (SELECT final_label AS value, CAST(COUNT(*) AS BIGINT) AS count FROM ({MAJORITY_VOTE_SQL}) GROUP BY 1)
SELECT 'raw' AS stage, value, count, count / SUM(count) OVER () AS share FROM raw
UNION ALL
SELECT 'voted' AS stage, value, count, count / SUM(count) OVER () AS share FROM voted
"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each lower-cased raw label, and of each voted label."""
    rows = train_rows(spark, data_dir).withColumn("_v", F.lower("label"))
    raw = votes.label_distribution(rows, "_v", "raw")
    voted = votes.label_distribution(train_votes(spark, data_dir), "final_label", "voted")
    return raw.unionByName(voted)


AGREEMENT_SUMMARY_SQL = f"""
SELECT final_label, CAST(COUNT(*) AS BIGINT) AS posts, AVG(agreement_ratio) AS mean_agreement,
       median(agreement_ratio) AS median_agreement
FROM ({MAJORITY_VOTE_SQL}) GROUP BY final_label
"""


def agreement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and mean / median agreement per majority class."""
    return votes.agreement_summary(train_votes(spark, data_dir))


AGREEMENT_HISTOGRAM_SQL = f"""
SELECT final_label, least(CAST(floor(greatest(count_yes, count_no) * 20 / annotator_count) AS INTEGER), 19) / 20.0
       AS bin_start, CAST(COUNT(*) AS BIGINT) AS posts
FROM ({MAJORITY_VOTE_SQL}) GROUP BY 1, 2
"""


def agreement_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of agreement ratios per majority class, bins of width 0.05."""
    return votes.agreement_histogram(train_votes(spark, data_dir), bins=20)


# -- profiles ---------------------------------------------------------------------

def _exact_rows(spark, data_dir):
    return train_rows(spark, data_dir).withColumn("y", exact_label_value(F.col("label")))


RATER_PROFILE_SQL = """
SELECT annotator_id, CAST(COUNT(*) AS BIGINT) AS annotations,
       AVG(CASE WHEN label_task1_1 = 'YES' THEN 1.0 ELSE 0.0 END) AS positive_rate,
       VAR_SAMP(CASE WHEN label_task1_1 = 'YES' THEN 1.0 ELSE 0.0 END) AS label_variance
FROM tweet_annotations WHERE label_task1_1 IS NOT NULL GROUP BY annotator_id
"""


def rater_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training rater: annotations, positive rate (exact YES) and label variance."""
    return profiles.rater_profile(_exact_rows(spark, data_dir), "annotator_id")


ITEM_PROFILE_SQL = """
SELECT id_exist, CAST(COUNT(*) AS BIGINT) AS annotations,
       AVG(CASE WHEN label_task1_1 = 'YES' THEN 1.0 ELSE 0.0 END) AS mean_label,
       VAR_SAMP(CASE WHEN label_task1_1 = 'YES' THEN 1.0 ELSE 0.0 END) AS label_variance,
       abs(0.5 - AVG(CASE WHEN label_task1_1 = 'YES' THEN 1.0 ELSE 0.0 END)) AS difficulty
FROM tweet_annotations WHERE label_task1_1 IS NOT NULL GROUP BY id_exist
"""


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training post id: annotations, mean label, variance and difficulty."""
    rows = _exact_rows(spark, data_dir).withColumnRenamed("item_id", "id_exist")
    return profiles.item_profile(rows, "id_exist")


RATER_LABEL_STATS_SQL = """
WITH r AS (
  SELECT 'train' AS split, annotator_id, CASE WHEN label_task1_1 = 'YES' THEN 1.0 ELSE 0.0 END AS y
  FROM tweet_annotations WHERE label_task1_1 IS NOT NULL
  UNION ALL
  SELECT 'dev' AS split, annotator AS annotator_id, CASE WHEN sexist = 'YES' THEN 1.0 ELSE 0.0 END AS y
  FROM dev_annotations WHERE sexist IS NOT NULL),
s AS (SELECT split, annotator_id, AVG(y) AS mean_label, VAR_SAMP(y) AS label_variance FROM r GROUP BY 1, 2)
SELECT split, annotator_id, mean_label, label_variance,
       CASE WHEN mean_label <= 0 OR mean_label >= 1 THEN 0.0
            ELSE -mean_label * log2(mean_label) - (1 - mean_label) * log2(1 - mean_label) END AS label_entropy
FROM s
"""


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and dev rows with the exact-YES label value ``y``."""
    rows = train_rows(spark, data_dir).unionByName(dev_rows(spark, data_dir))
    return rows.withColumn("y", exact_label_value(F.col("label")))


def rater_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (split, rater): mean label, sample variance and binary entropy; raters never pooled."""
    return profiles.rater_label_stats(labelled_rows(spark, data_dir), ["split", "annotator_id"])


RATER_WORKLOAD_SQL = """
SELECT row_id, annotator_id, CAST(COUNT(*) OVER (PARTITION BY annotator_id) AS BIGINT) AS n_labeled
FROM tweet_annotations
"""


def rater_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row with the number of rows its rater labelled."""
    rows = train_rows(spark, data_dir).select("row_id", "annotator_id")
    return profiles.rater_workload(rows, "annotator_id").select("row_id", "annotator_id", "n_labeled")


DENSE_IDS_SQL = """
WITH r AS (SELECT 'rater' AS kind, annotator_id AS key, MIN(row_id) AS first_row_id FROM tweet_annotations GROUP BY 2),
p AS (SELECT 'post' AS kind, CAST(id_exist AS VARCHAR) AS key, MIN(row_id) AS first_row_id FROM tweet_annotations GROUP BY 2),
u AS (SELECT * FROM r UNION ALL SELECT * FROM p)
SELECT kind, key, first_row_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY kind ORDER BY first_row_id, key) AS BIGINT) AS dense_id
FROM u
"""


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes for raters and posts in order of first appearance."""
    rows = train_rows(spark, data_dir)
    raters = profiles.dense_ids(rows, "annotator_id", kind="rater")
    posts = profiles.dense_ids(rows.withColumn("item_id", F.col("item_id").cast("string")), "item_id", kind="post")
    return raters.unionByName(posts)


DATASET_SUMMARY_SQL = """
WITH t AS (SELECT annotator_id AS r, id_exist AS i,
                  CASE WHEN label_task1_1 IS NULL THEN NULL WHEN lower(label_task1_1) = 'yes' THEN 1.0 ELSE 0.0 END AS y
           FROM tweet_annotations),
d AS (SELECT annotator AS r, id_exist AS i,
             CASE WHEN sexist IS NULL THEN NULL WHEN lower(sexist) = 'yes' THEN 1.0 ELSE 0.0 END AS y
      FROM dev_annotations),
s AS (
  SELECT 'train' AS split, COUNT(*) AS rows, COUNT(DISTINCT r) AS raters, COUNT(DISTINCT i) AS posts, AVG(y) AS pr,
         (SELECT COUNT(*) FROM (SELECT DISTINCT r, i FROM t)) AS pairs FROM t
  UNION ALL
  SELECT 'dev', COUNT(*), COUNT(DISTINCT r), COUNT(DISTINCT i), AVG(y),
         (SELECT COUNT(*) FROM (SELECT DISTINCT r, i FROM d)) FROM d)
SELECT split, CAST(rows AS BIGINT) AS rows, CAST(12 AS BIGINT) AS columns, CAST(raters AS BIGINT) AS raters,
       CAST(posts AS BIGINT) AS posts, pr AS positive_rate, 1 - pairs / (raters * posts) AS sparsity
FROM s
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, raters, posts, positive rate and sparsity of the train and dev splits."""
    out = None
    for split, table in (("train", "tweet_annotations"), ("dev", "dev_annotations")):
        n_cols = len(read_table(spark, data_dir, table).columns)
        rows = raw_split(spark, data_dir, split).withColumn("_y", folded_label_value(F.col("label")))
        one = profiles.dataset_summary(rows, split, n_cols, "annotator_id", "item_id", "_y")
        out = one if out is None else out.unionByName(one)
    return out


PROFILE_HISTOGRAMS_SQL = f"""
WITH rp AS ({RATER_PROFILE_SQL}), ip AS ({ITEM_PROFILE_SQL}),
m AS (
  SELECT 'rater_rate' AS measure, positive_rate AS x FROM rp
  UNION ALL SELECT 'rater_workload', CAST(annotations AS DOUBLE) FROM rp
  UNION ALL SELECT 'item_rate', mean_label FROM ip
  UNION ALL SELECT 'item_difficulty', difficulty FROM ip),
b AS (SELECT measure, MIN(x) AS lo, MAX(x) AS hi FROM m WHERE x IS NOT NULL GROUP BY measure),
j AS (SELECT m.measure, lo, hi,
             CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) * 20 / (hi - lo)) AS INTEGER) + 1, 20) END AS bin
      FROM m JOIN b USING (measure) WHERE x IS NOT NULL)
SELECT measure, bin, CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * (hi - lo) / 20.0 END AS bin_start,
       CAST(COUNT(*) AS BIGINT) AS count
FROM j GROUP BY measure, bin, lo, hi
"""


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histograms of rater rate and workload, post rate and difficulty."""
    rp = rater_profile(spark, data_dir)
    ip = item_profile(spark, data_dir)
    long = (
        rp.select(F.lit("rater_rate").alias("measure"), F.col("positive_rate").alias("x"))
        .unionByName(rp.select(F.lit("rater_workload").alias("measure"), F.col("annotations").cast("double").alias("x")))
        .unionByName(ip.select(F.lit("item_rate").alias("measure"), F.col("mean_label").alias("x")))
        .unionByName(ip.select(F.lit("item_difficulty").alias("measure"), F.col("difficulty").alias("x")))
    )
    return votes.equal_width_histogram(long, "measure", "x", bins=20)
