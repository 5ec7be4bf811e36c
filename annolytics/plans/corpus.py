"""Corpus jobs: cleaning, processed tokens, term statistics, keyness,
bigrams and collocations over the voted training posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.functions import text as tx
from annolytics.operators import text as ops
from annolytics.plans.consensus import MAJORITY_VOTE_SQL, train_rows, train_votes
from annolytics.sources.lookups import stop_words, word_stems

# -- SQL statements of the same results (entity decoding limited to the five XML entities) --

CLEAN_TEXT_SQL_EXPR = r"""regexp_replace(regexp_replace(regexp_replace(
  replace(replace(replace(replace(replace(regexp_replace({col}, '<[^>]*>', '', 'g'),
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
  '@[\p{{L}}\p{{N}}_]+', 'USER', 'g'), 'http\S+', 'URL', 'g'), '\.(\S)', '. \1', 'g')"""

CLEAN_POSTS_SQL = f"""
SELECT text, {CLEAN_TEXT_SQL_EXPR.format(col='text')} AS clean_text
FROM (SELECT DISTINCT tweet AS text FROM tweet_annotations)
"""

TOKENS_SQL_TEMPLATE = r"""
WITH docs AS ({docs}),
raw AS (SELECT text, regexp_extract_all(lower({clean}), '#?[\p{{L}}\p{{N}}_]+(?:[''’-][\p{{L}}\p{{N}}_]+)*') AS toks FROM docs),
ex AS (SELECT text, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM raw),
kept AS (SELECT ex.* FROM ex WHERE NOT regexp_full_match(token, '\p{{Nd}}+')
         AND token NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
st AS (SELECT kept.text, kept.pos, coalesce(s.stem, kept.token) AS t FROM kept LEFT JOIN word_stems s ON s.token = kept.token),
agg AS (SELECT text, list(t ORDER BY pos) AS tokens FROM st GROUP BY text)
SELECT docs.*, coalesce(agg.tokens, []) AS tokens FROM docs LEFT JOIN agg USING (text)
"""

_VOTED_DOCS_SQL = f"SELECT text, final_label FROM ({MAJORITY_VOTE_SQL})"
PROCESSED_TOKENS_SQL = TOKENS_SQL_TEMPLATE.format(docs=_VOTED_DOCS_SQL, clean=CLEAN_TEXT_SQL_EXPR.format(col="text"))

POST_BIGRAMS_SQL = f"""
WITH p AS ({PROCESSED_TOKENS_SQL})
SELECT text, CASE WHEN len(tokens) < 2 THEN []::VARCHAR[]
  ELSE list_transform(range(1, len(tokens)), lambda i: tokens[i] || '_' || tokens[i + 1]) END AS bigrams
FROM p
"""

DOC_TERM_COUNTS_SQL = f"""
WITH p AS ({PROCESSED_TOKENS_SQL}), e AS (SELECT text, unnest(tokens) AS term FROM p)
SELECT text, term, CAST(COUNT(*) AS BIGINT) AS count FROM e GROUP BY text, term
"""

TFIDF_WEIGHTS_SQL = f"""
WITH p AS ({PROCESSED_TOKENS_SQL}), c AS ({DOC_TERM_COUNTS_SQL}),
d AS (SELECT term, COUNT(*) AS df FROM c GROUP BY term), n AS (SELECT COUNT(*) AS n FROM p)
SELECT c.text, c.term, c.count * log10(n.n / d.df) AS weight FROM c JOIN d USING (term) CROSS JOIN n
"""

TOP_TERMS_SQL = f"""
WITH c AS ({DOC_TERM_COUNTS_SQL}), t AS (SELECT term, CAST(SUM(count) AS BIGINT) AS total FROM c GROUP BY term)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC, term) AS INTEGER) AS rank, term, total
FROM t ORDER BY total DESC, term LIMIT 20
"""

CLASS_TOP_TERMS_SQL = f"""
WITH p AS ({PROCESSED_TOKENS_SQL}), w AS ({TFIDF_WEIGHTS_SQL}),
s AS (SELECT p.final_label, w.term, SUM(w.weight) AS total_weight FROM w JOIN p USING (text) GROUP BY 1, 2),
n AS (SELECT final_label, COUNT(*) AS n FROM p GROUP BY 1),
r AS (SELECT s.final_label, s.term, s.total_weight, s.total_weight / n.n AS mean_weight,
             ROW_NUMBER() OVER (PARTITION BY s.final_label ORDER BY s.total_weight DESC, s.term) AS rank
      FROM s JOIN n USING (final_label))
SELECT final_label, CAST(rank AS INTEGER) AS rank, term, total_weight, mean_weight FROM r WHERE rank <= 30
"""

CLASS_TOP_BIGRAMS_SQL = f"""
WITH p AS ({PROCESSED_TOKENS_SQL}),
b AS (SELECT final_label, unnest(CASE WHEN len(tokens) < 2 THEN []::VARCHAR[]
        ELSE list_transform(range(1, len(tokens)), lambda i: tokens[i] || '_' || tokens[i + 1]) END) AS bigram FROM p),
c AS (SELECT final_label, bigram, COUNT(*) AS count FROM b GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY final_label ORDER BY count DESC, bigram) AS rank FROM c)
SELECT final_label, CAST(rank AS INTEGER) AS rank, bigram, CAST(count AS BIGINT) AS count FROM r WHERE rank <= 20
"""

COLLOCATIONS_SQL = f"""
WITH p AS ({PROCESSED_TOKENS_SQL}),
pr AS (SELECT final_label, unnest(CASE WHEN len(tokens) < 2 THEN []::STRUCT(w1 VARCHAR, w2 VARCHAR)[]
         ELSE list_transform(range(1, len(tokens)), lambda i: {{'w1': tokens[i], 'w2': tokens[i + 1]}}) END) AS x FROM p),
n11 AS (SELECT final_label, x.w1 AS w1, x.w2 AS w2, COUNT(*) AS n FROM pr GROUP BY 1, 2, 3),
f AS (SELECT final_label, w1, SUM(n) AS n1 FROM n11 GROUP BY 1, 2),
s AS (SELECT final_label, w2, SUM(n) AS n2 FROM n11 GROUP BY 1, 2),
t AS (SELECT final_label, SUM(n) AS nn FROM n11 GROUP BY 1),
c AS (SELECT n11.final_label, n11.w1 || ' ' || n11.w2 AS collocation, n11.n AS count,
             n11.n + 0.5 AS c11, f.n1 - n11.n + 0.5 AS c10, s.n2 - n11.n + 0.5 AS c01,
             t.nn - f.n1 - s.n2 + n11.n + 0.5 AS c00
      FROM n11 JOIN f USING (final_label, w1) JOIN s USING (final_label, w2) JOIN t USING (final_label)
      WHERE n11.n >= 5),
l AS (SELECT *, ln(c11 * c00 / (c10 * c01)) AS "lambda" FROM c),
z AS (SELECT *, "lambda" / sqrt(1 / c11 + 1 / c10 + 1 / c01 + 1 / c00) AS z FROM l),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY final_label ORDER BY "lambda" DESC, z DESC, collocation) AS rank FROM z)
SELECT final_label, CAST(rank AS INTEGER) AS rank, collocation, CAST(count AS BIGINT) AS count, "lambda", z
FROM r WHERE rank <= 15
"""

CONTEXT_TERMS_SQL = f"""
WITH p AS ({PROCESSED_TOKENS_SQL}), c AS ({DOC_TERM_COUNTS_SQL}),
w AS (SELECT term AS word FROM (SELECT term, SUM(count) AS total FROM c GROUP BY term) ORDER BY total DESC, term LIMIT 1),
e AS (SELECT p.tokens, w.word, generate_subscripts(p.tokens, 1) AS j FROM p CROSS JOIN w),
h AS (SELECT tokens, word, list_filter(range(1, len(tokens) + 1), lambda i: tokens[i] = word) AS hits FROM p CROSS JOIN w),
ctx AS (SELECT unnest(list_transform(list_filter(range(1, len(tokens) + 1),
                lambda j: len(list_filter(hits, lambda x: abs(x - j) <= 3)) > 0), lambda j: tokens[j])) AS term
        FROM h WHERE len(hits) > 0),
cnt AS (SELECT term, COUNT(*) AS count FROM ctx GROUP BY term)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, term) AS INTEGER) AS rank, term, CAST(count AS BIGINT) AS count
FROM cnt ORDER BY count DESC, term LIMIT 10
"""


# -- jobs ---------------------------------------------------------------------------

def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct training post text and its cleaned form."""
    return ops.clean_posts(train_rows(spark, data_dir).select("text"))


def voted_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The voted training posts with ``doc_key`` and processed ``tokens``."""
    docs = train_votes(spark, data_dir).select("text", "final_label")
    return ops.process_tokens(docs, stop_words(spark, data_dir), word_stems(spark, data_dir))


def processed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered processed tokens of each voted training post."""
    return voted_docs(spark, data_dir).select("text", "final_label", "tokens")


def post_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent processed tokens joined by an underscore, per voted post."""
    return voted_docs(spark, data_dir).select("text", tx.bigrams(F.col("tokens")).alias("bigrams"))


def _with_text(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.join(docs.select("doc_key", "text"), "doc_key")


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each processed term in each voted post."""
    docs = voted_docs(spark, data_dir)
    return _with_text(ops.doc_term_counts(docs), docs).select("text", "term", "count")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of each term in each voted post, base-10 IDF over all voted posts."""
    docs = voted_docs(spark, data_dir)
    weights = ops.tfidf(ops.doc_term_counts(docs), docs)
    return _with_text(weights, docs).select("text", "term", "weight")


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent processed terms."""
    return ops.top_terms(ops.term_occurrences(voted_docs(spark, data_dir)), 20)


def class_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per majority class, the thirty terms with the largest summed TF-IDF."""
    return ops.class_top_terms(voted_docs(spark, data_dir), 30)


def term_keyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed chi-square keyness of each term for yes posts against no posts."""
    docs = voted_docs(spark, data_dir)
    return ops.keyness(ops.term_occurrences(docs), docs, "yes")


def context_terms(spark: SparkSession, data_dir: str, word: str | None = None) -> DataFrame:
    """Top terms within three tokens of a word; by default the most frequent processed term."""
    docs = voted_docs(spark, data_dir)
    if word is None:
        target = ops.top_terms(ops.term_occurrences(docs), 1).select(F.col("term").alias("word"))
    else:
        target = spark.range(1).select(F.lit(word).alias("word"))
    return ops.context_terms(docs, target, window=3, k=10)


def class_top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent processed bigrams per majority class."""
    return ops.class_top_bigrams(voted_docs(spark, data_dir), 20)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per majority class, the fifteen strongest collocations by log odds ratio."""
    return ops.collocations(voted_docs(spark, data_dir), min_count=5, k=15)
