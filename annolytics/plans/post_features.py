"""Per-post feature jobs over the distinct post texts of all three splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.functions.labels import folded_label_value
from annolytics.operators import features as feat
from annolytics.operators import text as text_ops
from annolytics.operators.demographics import panel_demographics as panel_demographics_op
from annolytics.plans.consensus import MAJORITY_VOTE_SQL, train_votes
from annolytics.plans.corpus import voted_docs
from annolytics.plans.demographics import PANEL_DEMOGRAPHICS_SQL, all_rows
from annolytics.sources.lookups import emotion_lexicon, sentiment_lexicon

LENGTH_COLUMNS = ["char_count", "word_count"]
STYLE_COLUMNS = ["avg_word_length", "avg_sentence_length", "lexical_diversity", "question_marks",
                 "exclamation_marks", "capital_ratio"]
SEQUENCE_COLUMNS = ["sentiment_variance", "sentiment_range", "sentiment_shift", "all_positive", "all_negative", "mixed"]

ALL_POSTS_SQL = """
SELECT DISTINCT tweet AS text FROM (
  SELECT tweet FROM tweet_annotations UNION ALL SELECT tweet FROM dev_annotations UNION ALL SELECT tweet FROM test_annotations)
"""


def all_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exact post texts of the three splits."""
    return all_rows(spark, data_dir).select("text").distinct()


# -- length, sentences and style ------------------------------------------------------

LENGTH_FEATURES_SQL = f"""
SELECT text, CAST(length(text) AS BIGINT) AS char_count,
       CAST(CASE WHEN text = '' THEN 0
                 ELSE len(regexp_split_to_array(text, '\\s+')) - CASE WHEN regexp_matches(text, '\\s$') THEN 1 ELSE 0 END
            END AS BIGINT) AS word_count
FROM ({ALL_POSTS_SQL})
"""


def length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character count and white-space piece count of each post."""
    return feat.length_features(all_posts(spark, data_dir))


SENTENCES_SQL_EXPR = (
    "list_filter(list_transform(regexp_extract_all({col}, '[^.!?]+[.!?]*'), "
    "lambda s: regexp_replace(s, '^\\s+|\\s+$', '', 'g')), lambda s: s <> '')"
)

POST_SENTENCES_SQL = f"""
WITH s AS (SELECT text, {SENTENCES_SQL_EXPR.format(col='text')} AS ss FROM ({ALL_POSTS_SQL}))
SELECT text, CAST(generate_subscripts(ss, 1) AS INTEGER) AS pos, unnest(ss) AS sentence FROM s
"""


def post_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered sentences of each distinct post."""
    return feat.post_sentences(all_posts(spark, data_dir))


STYLE_FEATURES_SQL = f"""
WITH p AS (SELECT text, list_filter(regexp_split_to_array(text, '\\s+'), lambda w: w <> '') AS w,
                  len({SENTENCES_SQL_EXPR.format(col='text')}) AS ns FROM ({ALL_POSTS_SQL}))
SELECT text,
  CASE WHEN len(w) > 0 THEN list_sum(list_transform(w, lambda x: length(x))) / len(w) ELSE 0.0 END AS avg_word_length,
  CASE WHEN ns > 0 THEN len(w) / ns ELSE 0.0 END AS avg_sentence_length,
  CASE WHEN len(w) > 0 THEN len(list_distinct(w)) / len(w) ELSE 0.0 END AS lexical_diversity,
  CAST(length(text) - length(replace(text, '?', '')) AS BIGINT) AS question_marks,
  CAST(length(text) - length(replace(text, '!', '')) AS BIGINT) AS exclamation_marks,
  CASE WHEN length(regexp_replace(text, '[^A-Za-z]', '', 'g')) > 0
       THEN length(regexp_replace(text, '[^A-Z]', '', 'g')) / length(regexp_replace(text, '[^A-Za-z]', '', 'g'))
       ELSE 0.0 END AS capital_ratio
FROM p
"""


def style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Style measures of each post."""
    return feat.style_features(all_posts(spark, data_dir))


# -- lexicon sentiment and emotions -----------------------------------------------------

SENTIMENT_SCORE_SQL = f"""
WITH p AS ({ALL_POSTS_SQL}),
w AS (SELECT text, unnest(list_distinct(regexp_extract_all(lower(text), '[\\p{{L}}'']+'))) AS word FROM p),
s AS (SELECT w.text, SUM(l.valence) AS score FROM w JOIN sentiment_lexicon l ON l.word = w.word GROUP BY w.text)
SELECT p.text, CAST(coalesce(s.score, 0) AS DECIMAL(16, 3)) AS score FROM p LEFT JOIN s USING (text)
"""


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed valence of each post's distinct lexicon words."""
    return feat.sentiment_score(all_posts(spark, data_dir), sentiment_lexicon(spark, data_dir))


SENTIMENT_SEQUENCE_SQL = f"""
WITH p AS ({ALL_POSTS_SQL}),
ss AS (SELECT text, {SENTENCES_SQL_EXPR.format(col='text')} AS ss FROM p),
s AS (SELECT text, generate_subscripts(ss, 1) AS pos, unnest(ss) AS sentence FROM ss),
w AS (SELECT text, pos, unnest(list_distinct(regexp_extract_all(lower(sentence), '[\\p{{L}}'']+'))) AS word FROM s),
sc AS (SELECT w.text, w.pos, SUM(l.valence) AS score FROM w JOIN sentiment_lexicon l ON l.word = w.word GROUP BY 1, 2),
f AS (SELECT s.text, s.pos, CAST(coalesce(sc.score, 0) AS DECIMAL(16, 3)) AS sc FROM s LEFT JOIN sc USING (text, pos)),
d AS (SELECT text, COUNT(*) AS n, VAR_SAMP(CAST(sc AS DOUBLE)) AS v, CAST(MAX(sc) - MIN(sc) AS DOUBLE) AS r,
             CAST(arg_max(sc, pos) - arg_min(sc, pos) AS DOUBLE) AS sh, MIN(sc) AS mn, MAX(sc) AS mx FROM f GROUP BY text)
SELECT p.text,
  CASE WHEN coalesce(n, 0) >= 2 THEN v ELSE 0.0 END AS sentiment_variance,
  CASE WHEN coalesce(n, 0) >= 2 THEN r ELSE 0.0 END AS sentiment_range,
  CASE WHEN coalesce(n, 0) >= 2 THEN sh ELSE 0.0 END AS sentiment_shift,
  CASE WHEN coalesce(n, 0) >= 1 AND mn > 0 THEN 1 ELSE 0 END AS all_positive,
  CASE WHEN coalesce(n, 0) >= 1 AND mx < 0 THEN 1 ELSE 0 END AS all_negative,
  CASE WHEN coalesce(n, 0) >= 1 AND mx > 0 AND mn < 0 THEN 1 ELSE 0 END AS mixed
FROM p LEFT JOIN d USING (text)
"""


def sentiment_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How lexicon sentiment moves across each post's sentences."""
    return feat.sentiment_sequence(all_posts(spark, data_dir), sentiment_lexicon(spark, data_dir))


EMOTION_COUNTS_SQL = f"""
WITH p AS ({ALL_POSTS_SQL}),
w AS (SELECT text, unnest(list_distinct(regexp_extract_all(lower(text), '[\\p{{L}}'']+'))) AS word FROM p),
l AS (SELECT DISTINCT word, emotion FROM emotion_lexicon),
h AS (SELECT w.text, l.emotion, COUNT(*) AS hits FROM w JOIN l ON l.word = w.word GROUP BY 1, 2),
e AS (SELECT unnest(['anger', 'anticipation', 'disgust', 'fear', 'joy', 'sadness', 'surprise', 'trust',
                     'negative', 'positive']) AS emotion)
SELECT p.text, e.emotion, CAST(coalesce(h.hits, 0) AS BIGINT) AS hits
FROM p CROSS JOIN e LEFT JOIN h ON h.text = p.text AND h.emotion = e.emotion
"""


def emotion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words linked to each of ten emotions, per post."""
    return feat.emotion_counts(all_posts(spark, data_dir), emotion_lexicon(spark, data_dir))


EMOTION_SUMMARY_SQL = f"""
WITH c AS ({EMOTION_COUNTS_SQL}),
w AS (SELECT text, list(hits ORDER BY CASE emotion WHEN 'anger' THEN 1 WHEN 'anticipation' THEN 2 WHEN 'disgust' THEN 3
        WHEN 'fear' THEN 4 WHEN 'joy' THEN 5 WHEN 'sadness' THEN 6 WHEN 'surprise' THEN 7 WHEN 'trust' THEN 8 END)
        FILTER (WHERE emotion NOT IN ('negative', 'positive')) AS a,
        MAX(hits) FILTER (WHERE emotion = 'negative') AS neg, MAX(hits) FILTER (WHERE emotion = 'positive') AS pos
      FROM c GROUP BY text)
SELECT text, CASE WHEN pos = 0 THEN CAST(neg AS DOUBLE) ELSE neg / pos END AS neg_pos_ratio,
       CAST(len(list_filter(a, lambda x: x > 0)) AS INTEGER) AS emotional_complexity,
       CASE WHEN list_max(a) > 0 THEN (['anger', 'anticipation', 'disgust', 'fear', 'joy', 'sadness', 'surprise',
            'trust'])[list_position(a, list_max(a))] ELSE 'none' END AS dominant_emotion
FROM w
"""


def _emotion_summary(spark, data_dir, posts=None):
    posts = all_posts(spark, data_dir) if posts is None else posts
    return feat.emotion_summary(feat.emotion_hits(posts, emotion_lexicon(spark, data_dir)))


def emotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative-to-positive ratio, emotions present and dominant emotion per post."""
    return _emotion_summary(spark, data_dir)


EMOTION_SHARE_BY_CLASS_SQL = f"""
WITH v AS ({MAJORITY_VOTE_SQL}), s AS ({EMOTION_SUMMARY_SQL}),
j AS (SELECT v.final_label, s.dominant_emotion, COUNT(*) AS posts FROM v JOIN s USING (text) GROUP BY 1, 2)
SELECT final_label, dominant_emotion, CAST(posts AS BIGINT) AS posts,
       posts / SUM(posts) OVER (PARTITION BY final_label) AS share FROM j
"""


def emotion_share_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each dominant emotion among the posts of each majority class."""
    v = train_votes(spark, data_dir)
    summary = _emotion_summary(spark, data_dir, v.select("text"))
    counts = v.join(summary, "text").groupBy("final_label", "dominant_emotion").agg(F.count(F.lit(1)).alias("posts"))
    sizes = counts.groupBy("final_label").agg(F.sum("posts").alias("_n"))
    return counts.join(F.broadcast(sizes), "final_label").select(
        "final_label", "dominant_emotion", "posts", (F.col("posts") / F.col("_n")).alias("share")
    )


# -- keywords, collocations and rules ------------------------------------------------------

def keyword_flags(spark: SparkSession, data_dir: str, words: list[str] | None = None) -> DataFrame:
    """Whole-word flags of keywords in each post; by default the twenty most frequent processed terms.

    The keyword list is a top-k report (at most twenty words) read on the driver.
    """
    if words is None:
        top = text_ops.top_terms(text_ops.term_occurrences(voted_docs(spark, data_dir)), 20)
        words = [r["term"] for r in top.select("term").collect()]
    return feat.keyword_flags(all_posts(spark, data_dir), words)


def fitted_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_ops.collocations(voted_docs(spark, data_dir), min_count=5, k=15)


def collocation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substring flags of the training collocations in every post, with matches per class."""
    return feat.collocation_flags(all_posts(spark, data_dir), fitted_collocations(spark, data_dir))


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rule flags per (split, post) from words and panel composition."""
    panels = panel_demographics_op(all_rows(spark, data_dir), ["split", "text"])
    return feat.rule_flags(panels)


RULE_FLAGS_SQL = f"""
WITH p AS ({PANEL_DEMOGRAPHICS_SQL})
SELECT split, text,
  CAST(coalesce(contains(lower(text), 'whore') AND prop_doctorate > 0.30, false) AS INTEGER) AS rule_word_doctorate_high,
  CAST(contains(lower(text), 'hate') AND contains(lower(text), 'women') AS INTEGER) AS rule_pair,
  CAST(coalesce(contains(lower(text), 'bitch') AND prop_doctorate < 0.20, false) AS INTEGER) AS rule_word_doctorate_low,
  CAST(contains(lower(text), 'rape') AND middle_eastern = 0 AS INTEGER) AS rule_word_no_middle_eastern,
  CAST(contains(lower(text), 'like') AND contains(lower(text), 'women') AS INTEGER) AS rule_pair_2
FROM p
"""


CLASS_FEATURE_MEANS_SQL = f"""
WITH v AS ({MAJORITY_VOTE_SQL}), l AS ({LENGTH_FEATURES_SQL}), s AS ({STYLE_FEATURES_SQL}),
j AS (SELECT v.final_label, l.*, s.* EXCLUDE (text) FROM v JOIN l USING (text) JOIN s USING (text)),
u AS (UNPIVOT j ON {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in LENGTH_COLUMNS + STYLE_COLUMNS)}
      INTO NAME feature VALUE x)
SELECT final_label, feature, AVG(x) FILTER (WHERE NOT isnan(x)) AS mean FROM u GROUP BY 1, 2
"""


def class_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each style and length feature per majority class, in long form."""
    v = train_votes(spark, data_dir).select("text", "final_label")
    posts = v.select("text")
    joined = v.join(feat.length_features(posts), "text").join(feat.style_features(posts), "text")
    cols = LENGTH_COLUMNS + STYLE_COLUMNS
    long = joined.select(
        "final_label",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols])).alias("_f"),
    ).select("final_label", "_f.feature", "_f.x")
    kept = long.filter(F.col("x").isNotNull() & ~F.isnan("x"))
    means = kept.groupBy("final_label", "feature").agg(F.avg("x").alias("mean"))
    grid = long.select("final_label", "feature").distinct()
    return grid.join(means, ["final_label", "feature"], "left")


def _voted_feature_rows(spark, data_dir):
    """Voted training posts with y and the length, style and sentiment-sequence features."""
    v = train_votes(spark, data_dir).select("text", "final_label")
    posts = v.select("text")
    return (
        v.join(feat.length_features(posts), "text")
        .join(feat.style_features(posts), "text")
        .join(feat.sentiment_sequence(posts, sentiment_lexicon(spark, data_dir)), "text")
        .withColumn("y", folded_label_value(F.col("final_label")))
    )


def _top_terms_sql():
    from annolytics.plans.corpus import TOP_TERMS_SQL
    return TOP_TERMS_SQL


KEYWORD_FLAGS_SQL = f"""
WITH p AS ({ALL_POSTS_SQL}), w AS (SELECT term AS word FROM ({_top_terms_sql()}))
SELECT p.text, w.word,
  CAST(regexp_matches(lower(p.text), '(^|[^\\p{{L}}\\p{{N}}_])' || regexp_replace(w.word, '([#''-])', '\\\\\\1', 'g')
       || '([^\\p{{L}}\\p{{N}}_]|$)') AS INTEGER) AS flag
FROM p CROSS JOIN w
"""


def _collocations_sql():
    from annolytics.plans.corpus import COLLOCATIONS_SQL
    return COLLOCATIONS_SQL


COLLOCATION_FLAGS_SQL = f"""
WITH p AS ({ALL_POSTS_SQL}), c AS (SELECT final_label, collocation FROM ({_collocations_sql()})),
f AS (SELECT p.text, c.final_label, c.collocation, CAST(contains(lower(p.text), c.collocation) AS INTEGER) AS flag
      FROM p CROSS JOIN c)
SELECT text, final_label, collocation, flag,
       CAST(SUM(flag) OVER (PARTITION BY text, final_label) AS BIGINT) AS class_count FROM f
"""
