"""Jobs relating rater demographics to labels, and rater rosters and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.functions.labels import folded_label_value
from annolytics.operators import demographics as demo
from annolytics.operators import profiles
from annolytics.plans.consensus import RATER_LABEL_STATS_SQL, dev_rows, labelled_rows, test_rows, train_rows
from annolytics.session import work_dir
from annolytics.sources import annotations as src
from annolytics.sources.lookups import country_regions

ATTRS = demo.ATTRIBUTES


def ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Canonical annotation table of all three splits, written partitioned by split and read back.

    ``out_path`` is by default a new folder in the shared one.

    Fails before writing anything when a split lacks a required column.
    """
    table = src.read_annotations(spark, data_dir)
    out_path = out_path or work_dir(spark, "annotations")
    src.write_annotations(table, out_path)
    return spark.read.schema(src.CANONICAL_SCHEMA).parquet(out_path).select(*src.CANONICAL_SCHEMA.names)


def annotation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three raw splits in one canonical table with a normalised label."""
    return ingest(spark, data_dir)


ANNOTATION_INGEST_SQL = """
SELECT 'train' AS split, row_id, id_exist AS item_id, tweet AS text, annotator_id, gender, age, ethnicity, education,
       country, lower(label_task1_1) AS label,
       CASE WHEN label_task1_1 IS NULL THEN NULL WHEN lower(label_task1_1) = 'yes' THEN 1 ELSE 0 END AS label_value,
       labelled_at
FROM tweet_annotations
UNION ALL
SELECT 'dev', row_id, id_exist, tweet, annotator, gender, age_group, ethnicity, study_level, country, lower(sexist),
       CASE WHEN sexist IS NULL THEN NULL WHEN lower(sexist) = 'yes' THEN 1 ELSE 0 END, labelled_at
FROM dev_annotations
UNION ALL
SELECT 'test', row_id, id_exist, tweet, annotator, gender, age_group, ethnicity, study_level, country,
       CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), labelled_at
FROM test_annotations
"""


def _folded_train(spark, data_dir):
    return train_rows(spark, data_dir).withColumn("y", folded_label_value(F.col("label")))


GROUP_LABEL_RATE_SQL = """
WITH r AS (SELECT gender, age, ethnicity, education, country,
                  CASE WHEN lower(label_task1_1) = 'yes' THEN 1.0 ELSE 0.0 END AS y
           FROM tweet_annotations WHERE label_task1_1 IS NOT NULL),
l AS (SELECT 'gender' AS attribute, gender AS value, y FROM r UNION ALL SELECT 'age', age, y FROM r
      UNION ALL SELECT 'ethnicity', ethnicity, y FROM r UNION ALL SELECT 'education', education, y FROM r
      UNION ALL SELECT 'country', country, y FROM r),
g AS (SELECT attribute, value, CAST(COUNT(*) AS BIGINT) AS annotations, AVG(y) AS positive_rate
      FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT * FROM g
WHERE annotations >= CASE attribute WHEN 'country' THEN 20 WHEN 'ethnicity' THEN 10 ELSE 0 END
"""


def group_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation count and positive rate per value of each rater attribute."""
    return demo.group_label_rate(_folded_train(spark, data_dir), ATTRS)


CONTINGENCY_TABLE_SQL = """
WITH r AS (SELECT gender, age, ethnicity, education, country, lower(label_task1_1) AS label FROM tweet_annotations),
l AS (SELECT 'gender' AS attribute, gender AS value, label FROM r UNION ALL SELECT 'age', age, label FROM r
      UNION ALL SELECT 'ethnicity', ethnicity, label FROM r UNION ALL SELECT 'education', education, label FROM r
      UNION ALL SELECT 'country', country, label FROM r),
k AS (SELECT * FROM l WHERE value IS NOT NULL AND label IS NOT NULL),
c AS (SELECT attribute, value, label, COUNT(*) AS n FROM k GROUP BY 1, 2, 3),
g AS (SELECT v.attribute, v.value, b.label FROM (SELECT DISTINCT attribute, value FROM k) v
      JOIN (SELECT DISTINCT attribute, label FROM k) b ON v.attribute = b.attribute)
SELECT g.attribute, g.value, g.label, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.attribute = c.attribute AND g.value = c.value AND g.label = c.label
"""


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute value x lower-cased label counts for the five attributes, zero cells included."""
    rows = train_rows(spark, data_dir).withColumn("label", F.lower("label"))
    return demo.contingency_table(rows, ATTRS, "label")


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of independence of each attribute from the label; null without usable rows."""
    attributes = spark.createDataFrame([(a,) for a in ATTRS], "attribute string")
    return attributes.join(demo.chi_square(contingency_table(spark, data_dir)), "attribute", "left")


def demographic_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive rate per attribute value beside the attribute's chi-square test."""
    rates = group_label_rate(spark, data_dir)
    tests = chi_square_tests(spark, data_dir)
    return rates.join(F.broadcast(tests), "attribute").select(
        "attribute", "value", "annotations", "positive_rate", "statistic", "dof", "p_value"
    )


# -- panels -----------------------------------------------------------------------

def all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three splits with canonical names and labels as exported."""
    return train_rows(spark, data_dir).unionByName(dev_rows(spark, data_dir)).unionByName(test_rows(spark, data_dir))


PANEL_DEMOGRAPHICS_SQL = """
WITH a AS (
  SELECT 'train' AS split, tweet, age, education, country, ethnicity FROM tweet_annotations
  UNION ALL SELECT 'dev', tweet, age_group, study_level, country, ethnicity FROM dev_annotations
  UNION ALL SELECT 'test', tweet, age_group, study_level, country, ethnicity FROM test_annotations)
SELECT split, tweet AS text,
       AVG(CASE WHEN age IS NULL THEN NULL WHEN age = '18-22' THEN 1.0 ELSE 0.0 END) AS prop_age_18_22,
       AVG(CASE WHEN education IS NULL THEN NULL WHEN education = 'Doctorate' THEN 1.0 ELSE 0.0 END) AS prop_doctorate,
       AVG(CASE WHEN country IS NULL THEN NULL WHEN country = 'Algeria' THEN 1.0 ELSE 0.0 END) AS prop_algeria,
       CAST(MAX(CASE WHEN ethnicity = 'Middle Eastern' THEN 1 ELSE 0 END) AS INTEGER) AS middle_eastern
FROM a GROUP BY 1, 2
"""


def panel_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (split, post text): shares of chosen demographic groups and the Middle Eastern flag."""
    return demo.panel_demographics(all_rows(spark, data_dir), ["split", "text"])


PANEL_FEATURE_MEANS_SQL = f"""
WITH s AS (SELECT * FROM ({RATER_LABEL_STATS_SQL}) WHERE split = 'train')
SELECT t.tweet AS text, AVG(s.mean_label) AS agg_mean_label, AVG(s.label_variance) AS agg_label_variance,
       AVG(s.label_entropy) AS agg_label_entropy
FROM tweet_annotations t LEFT JOIN s ON t.annotator_id = s.annotator_id
GROUP BY t.tweet
"""


def train_rater_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_rows(spark, data_dir).filter(F.col("split") == "train")
    return profiles.rater_label_stats(rows, ["annotator_id"])


def panel_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training post text: mean of its raters' training label statistics."""
    stats = train_rater_stats(spark, data_dir)
    return demo.panel_feature_means(
        train_rows(spark, data_dir), stats, "text", "annotator_id", ["mean_label", "label_variance", "label_entropy"]
    )


ANNOTATION_REGIONS_SQL = """
WITH l AS (SELECT lower(trim(country)) AS ck, MIN(region) AS region FROM country_regions GROUP BY 1)
SELECT t.row_id, t.country, coalesce(l.region, 'Other') AS region
FROM tweet_annotations t LEFT JOIN l ON lower(trim(t.country)) = l.ck
"""


def annotation_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """World region of each training annotation's country; unmatched names become Other."""
    rows = train_rows(spark, data_dir).select("row_id", "country")
    return demo.map_region(rows, country_regions(spark, data_dir)).select("row_id", "country", "region")


# -- rosters and encodings ----------------------------------------------------------

RATER_ROSTER_SQL = """
WITH a AS (
  SELECT 0 AS so, 'train' AS split, row_id, annotator_id, gender, age, ethnicity, education, country FROM tweet_annotations
  UNION ALL SELECT 1, 'dev', row_id, annotator, gender, age_group, ethnicity, study_level, country FROM dev_annotations
  UNION ALL SELECT 2, 'test', row_id, annotator, gender, age_group, ethnicity, study_level, country FROM test_annotations),
l AS (SELECT annotator_id, 'gender' AS attribute, gender AS value FROM a UNION ALL SELECT annotator_id, 'age', age FROM a
      UNION ALL SELECT annotator_id, 'ethnicity', ethnicity FROM a UNION ALL SELECT annotator_id, 'education', education FROM a
      UNION ALL SELECT annotator_id, 'country', country FROM a),
f AS (SELECT annotator_id, attribute, value, COUNT(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT annotator_id, attribute, value FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY annotator_id, attribute ORDER BY n DESC, value) AS rk FROM f) WHERE rk = 1),
fs AS (SELECT annotator_id, so, split, row_id FROM (
        SELECT annotator_id, so, split, row_id, ROW_NUMBER() OVER (PARTITION BY annotator_id ORDER BY so, row_id) AS rk FROM a)
       WHERE rk = 1)
SELECT fs.annotator_id,
       (SELECT value FROM m WHERE m.annotator_id = fs.annotator_id AND attribute = 'gender') AS gender,
       (SELECT value FROM m WHERE m.annotator_id = fs.annotator_id AND attribute = 'age') AS age,
       (SELECT value FROM m WHERE m.annotator_id = fs.annotator_id AND attribute = 'ethnicity') AS ethnicity,
       (SELECT value FROM m WHERE m.annotator_id = fs.annotator_id AND attribute = 'education') AS education,
       (SELECT value FROM m WHERE m.annotator_id = fs.annotator_id AND attribute = 'country') AS country,
       fs.split AS first_split, fs.row_id AS first_row_id,
       CAST(ROW_NUMBER() OVER (ORDER BY fs.so, fs.row_id, fs.annotator_id) AS BIGINT) AS position
FROM fs
"""


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return demo.rater_roster(all_rows(spark, data_dir), src.SPLIT_ORDER, ATTRS)


def rater_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One demographic profile per rater over all splits, with first appearance and position."""
    return roster(spark, data_dir)


ROSTER_DIFF_SQL = """
WITH d AS (SELECT DISTINCT annotator FROM dev_annotations), t AS (SELECT DISTINCT annotator FROM test_annotations)
SELECT annotator, 'dev_only' AS side FROM d WHERE annotator NOT IN (SELECT annotator FROM t)
UNION ALL
SELECT annotator, 'test_only' AS side FROM t WHERE annotator NOT IN (SELECT annotator FROM d)
"""


def roster_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters present in only one of the dev and test splits."""
    dev = src.read_table(spark, data_dir, "dev_annotations").select("annotator")
    test = src.read_table(spark, data_dir, "test_annotations").select("annotator")
    return demo.roster_diff(dev, test, "annotator", "dev_only", "test_only")


DEMOGRAPHIC_CODES_SQL = f"""
WITH r AS ({RATER_ROSTER_SQL}),
g AS (SELECT gender AS v, ROW_NUMBER() OVER (ORDER BY gender) AS c FROM (SELECT DISTINCT gender FROM r WHERE gender IS NOT NULL)),
e AS (SELECT ethnicity AS v, ROW_NUMBER() OVER (ORDER BY ethnicity) AS c FROM (SELECT DISTINCT ethnicity FROM r WHERE ethnicity IS NOT NULL)),
ed AS (SELECT education AS v, ROW_NUMBER() OVER (ORDER BY education) AS c FROM (SELECT DISTINCT education FROM r WHERE education IS NOT NULL)),
co AS (SELECT country AS v, ROW_NUMBER() OVER (ORDER BY country) AS c FROM (SELECT DISTINCT country FROM r WHERE country IS NOT NULL))
SELECT r.annotator_id, CAST(g.c AS INTEGER) AS gender_code,
       CAST(CASE r.age WHEN '18-22' THEN 1 WHEN '23-45' THEN 2 WHEN '46+' THEN 3 END AS INTEGER) AS age_code,
       CAST(e.c AS INTEGER) AS ethnicity_code, CAST(ed.c AS INTEGER) AS education_code, CAST(co.c AS INTEGER) AS country_code
FROM r LEFT JOIN g ON r.gender = g.v LEFT JOIN e ON r.ethnicity = e.v LEFT JOIN ed ON r.education = ed.v
LEFT JOIN co ON r.country = co.v
"""


def codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return demo.demographic_codes(roster(spark, data_dir))


def demographic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer demographic codes per rater for the bias model."""
    return codes(spark, data_dir)


DUMMY_ATTRS = ["gender", "age", "education", "ethnicity", "region"]


def regioned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All splits' rows with the looked-up region."""
    return demo.map_region(all_rows(spark, data_dir), country_regions(spark, data_dir))


def demographic_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 demographic and region indicators per annotation row, levels fixed from training."""
    rows = regioned_rows(spark, data_dir)
    levels = demo.one_hot_levels(rows.filter(F.col("split") == "train"), DUMMY_ATTRS)
    return demo.one_hot_long(rows, levels, DUMMY_ATTRS, ["split", "row_id"])


DEMOGRAPHIC_DUMMIES_SQL = """
WITH lk AS (SELECT lower(trim(country)) AS ck, MIN(region) AS region FROM country_regions GROUP BY 1),
a AS (
  SELECT 'train' AS split, row_id, gender, age, education, ethnicity, country FROM tweet_annotations
  UNION ALL SELECT 'dev', row_id, gender, age_group, study_level, ethnicity, country FROM dev_annotations
  UNION ALL SELECT 'test', row_id, gender, age_group, study_level, ethnicity, country FROM test_annotations),
r AS (SELECT a.*, coalesce(lk.region, 'Other') AS region FROM a LEFT JOIN lk ON lower(trim(a.country)) = lk.ck),
l AS (SELECT split, row_id, 'gender' AS attribute, gender AS value FROM r UNION ALL SELECT split, row_id, 'age', age FROM r
      UNION ALL SELECT split, row_id, 'education', education FROM r UNION ALL SELECT split, row_id, 'ethnicity', ethnicity FROM r
      UNION ALL SELECT split, row_id, 'region', region FROM r),
lv AS (SELECT attribute, value AS level FROM (
         SELECT attribute, value, ROW_NUMBER() OVER (PARTITION BY attribute ORDER BY value) AS rk
         FROM (SELECT DISTINCT attribute, value FROM l WHERE split = 'train' AND value IS NOT NULL)) WHERE rk > 1)
SELECT l.split, l.row_id, l.attribute || '_' || lv.level AS dummy,
       CAST(CASE WHEN l.value = lv.level THEN 1 ELSE 0 END AS INTEGER) AS value
FROM l JOIN lv ON l.attribute = lv.attribute
"""
