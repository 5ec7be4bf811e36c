"""Corpus processing and statistics over post texts.

Documents are keyed by ``doc_key`` = SHA-256 of the text, so per-token rows
shuffle a short key instead of the text; the text is joined back once at the
end.  Lookups (stop words, stems) are applied inside each post's row after a
size check.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annolytics.functions import text as tx
from annolytics.functions.stats import chi2_p_value, yates_chi2_term
from annolytics.operators.ordering import attach_totals
from annolytics.sources.lookups import bounded_broadcast


def with_doc_key(df: DataFrame, text: str = "text") -> DataFrame:
    return df.withColumn("doc_key", F.sha2(F.col(text), 256))


def clean_posts(posts: DataFrame, text: str = "text") -> DataFrame:
    """Distinct texts with ``clean_text``."""
    return posts.select(text).distinct().withColumn("clean_text", tx.clean_text(F.col(text)))


def token_lookup(stop: list[str], stems: dict[str, str]):
    """Column function on arrays of tokens: drops the stop words and replaces each other token by its stem, if it has one."""
    dropped, known, replaced = (pa.array(x, pa.string()) for x in (stop, list(stems), list(stems.values())))

    @F.arrow_udf("array<string>")
    def look_up(lists: pa.Array) -> pa.Array:
        tokens = lists.flatten().cast(pa.string())
        kept = pc.invert(pc.is_in(tokens, value_set=dropped))
        found = pc.coalesce(replaced.take(pc.index_in(tokens, value_set=known)), tokens).filter(kept)
        before = np.concatenate([[0], np.cumsum(kept.to_numpy(zero_copy_only=False))])  # tokens kept before each one
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(pa.array(before[np.concatenate([[0], ends]).astype(int)], pa.int32()), found)

    return look_up


def process_tokens(docs: DataFrame, stop_words: DataFrame, stems: DataFrame, text: str = "text",
                   max_lookup: int = 500_000) -> DataFrame:
    """Add ``doc_key``, if it is missing, and ordered ``tokens``: cleaned, tokenised, stop words and numbers removed, stemmed.

    ``docs`` must have one row per text; empty documents get an empty array.  The
    tokens stay in their row while they are looked up.  Only lookups of more than
    ``max_lookup`` rows, or with several stems for a token, are joined.
    """
    keyed = docs if "doc_key" in docs.columns else with_doc_key(docs, text)
    stop = [r[0] for r in stop_words.select("word").limit(max_lookup + 1).collect()]
    pairs = [tuple(r) for r in stems.select("token", "stem").limit(max_lookup + 1).collect()]
    if max(len(stop), len(pairs)) > max_lookup or len(dict(pairs)) < len(pairs):
        return _joined_tokens(keyed, stop_words, stems, text)
    raw = F.filter(tx.raw_tokens(tx.clean_text(F.col(text))), lambda t: ~t.rlike(tx.DIGITS_ONLY))
    return keyed.withColumn("tokens", token_lookup(stop, dict(pairs))(raw))


def _joined_tokens(keyed: DataFrame, stop_words: DataFrame, stems: DataFrame, text: str) -> DataFrame:
    """:func:`process_tokens` for lookups of any size: tokens are exploded, joined and gathered in position order."""
    exploded = keyed.select("doc_key", F.posexplode(tx.raw_tokens(tx.clean_text(F.col(text)))).alias("pos", "token"))
    kept = exploded.filter(~F.col("token").rlike(tx.DIGITS_ONLY))
    kept = kept.join(bounded_broadcast(stop_words.select(F.col("word").alias("token"))), "token", "left_anti")
    stemmed = kept.join(bounded_broadcast(stems.select("token", "stem")), "token", "left")
    gathered = stemmed.groupBy("doc_key").agg(
        F.sort_array(F.collect_list(F.struct("pos", F.coalesce("stem", "token").alias("t")))).alias("_p")
    )
    gathered = gathered.select("doc_key", F.transform("_p", lambda x: x["t"]).alias("tokens"))
    out = keyed.join(gathered, "doc_key", "left")
    return out.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))


def doc_term_counts(docs: DataFrame) -> DataFrame:
    """(doc_key, term, count) for every term of every document."""
    return docs.select("doc_key", F.explode("tokens").alias("term")).groupBy("doc_key", "term").agg(
        F.count(F.lit(1)).alias("count")
    )


def term_occurrences(docs: DataFrame, label: str = "final_label") -> DataFrame:
    """(label, term, count) with a count of 1 for every token: for totals over posts, which need no counts per post."""
    return docs.select(label, F.explode("tokens").alias("term"), F.lit(1).cast("long").alias("count"))


def tfidf(counts: DataFrame, docs: DataFrame) -> DataFrame:
    """weight = count * log10(N / df); N counts every document, empty ones included."""
    n_docs = docs.agg(F.count(F.lit(1)).alias("_N"))
    dfreq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    staged = attach_totals(counts.join(dfreq, "term"), n_docs)
    return staged.select("doc_key", "term", "count", (F.col("count") * F.log10(F.col("_N") / F.col("_df"))).alias("weight"))


def top_k(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k (a take-ordered, no global sort)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Ranks 1..k per group; the rank filter lets Spark cut each group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def top_terms(counts: DataFrame, k: int = 20) -> DataFrame:
    totals = counts.groupBy("term").agg(F.sum("count").cast("long").alias("total"))
    return top_k(totals, [F.desc("total"), F.asc("term")], k).select("rank", "term", "total")


def class_top_terms(docs: DataFrame, k: int = 30, label: str = "final_label") -> DataFrame:
    """Per class: summed TF-IDF per term and that sum over the class's document count.

    A term's inverse document frequency is the same in every post, so the sum is the
    term's count in the class times that frequency, and no counts per post are kept.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    uses = F.transform("tokens", lambda t: F.struct(t.alias("term"), one.alias("uses"), none.alias("posts")))
    posts = F.transform(F.array_distinct("tokens"), lambda t: F.struct(t.alias("term"), none.alias("uses"), one.alias("posts")))
    counts = docs.select(label, F.explode(F.concat(uses, posts)).alias("_t")).groupBy(label, F.col("_t.term").alias("term")).agg(
        F.sum("_t.uses").alias("_c"), F.sum("_t.posts").alias("_p"))
    counts = counts.withColumn("_df", F.sum("_p").over(Window.partitionBy("term")))
    sizes = docs.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    staged = attach_totals(counts, docs.agg(F.count(F.lit(1)).alias("_all"))).join(F.broadcast(sizes), label)
    staged = staged.withColumn("total_weight", F.col("_c") * F.log10(F.col("_all") / F.col("_df")))
    staged = staged.withColumn("mean_weight", F.col("total_weight") / F.col("_n"))
    ranked = top_k_per_group(staged, [label], [F.desc("total_weight"), F.asc("term")], k)
    return ranked.select(label, "rank", "term", "total_weight", "mean_weight")


def keyness(counts: DataFrame, docs: DataFrame, target: str = "yes", label: str = "final_label") -> DataFrame:
    """Signed chi-square of the term x class token table, Yates-corrected when an expected cell is below 5.

    ``counts`` are those of :func:`term_occurrences`, or per post with the label taken from ``docs``.
    """
    labelled = counts if label in counts.columns else counts.join(docs.select("doc_key", label), "doc_key")
    is_t = F.col(label) == target
    per_term = labelled.groupBy("term").agg(
        F.sum(F.when(is_t, F.col("count")).otherwise(0)).cast("long").alias("yes_count"),
        F.sum(F.when(~is_t, F.col("count")).otherwise(0)).cast("long").alias("no_count"),
    )
    totals = labelled.agg(
        F.sum(F.when(is_t, F.col("count")).otherwise(0)).alias("_ty"),
        F.sum(F.when(~is_t, F.col("count")).otherwise(0)).alias("_tn"),
    )
    s = attach_totals(per_term, totals)
    a = F.col("yes_count").cast("double")
    b = F.col("no_count").cast("double")
    c = F.col("_ty") - a
    d = F.col("_tn") - b
    n = a + b + c + d
    ea, eb, ec, ed = (a + c) * (a + b) / n, (b + d) * (a + b) / n, (a + c) * (c + d) / n, (b + d) * (c + d) / n
    s = s.withColumns({"_a": a, "_b": b, "_c": c, "_d": d, "_ea": ea, "_eb": eb, "_ec": ec, "_ed": ed})
    small = F.least("_ea", "_eb", "_ec", "_ed") < 5
    chi = sum(
        yates_chi2_term(F.col(o), F.col(e), small) for o, e in (("_a", "_ea"), ("_b", "_eb"), ("_c", "_ec"), ("_d", "_ed"))
    )
    sign = F.when(F.try_divide(F.col("_a"), F.col("_a") + F.col("_c")) > F.try_divide(F.col("_b"), F.col("_b") + F.col("_d")), 1.0).otherwise(-1.0)
    s = s.withColumn("chi2", sign * chi).withColumn("p_value", chi2_p_value(F.abs(F.col("chi2")), F.lit(1)))
    return s.select("term", "yes_count", "no_count", "chi2", "p_value", (F.col("p_value") < 0.05).alias("significant"))


def context_terms(docs: DataFrame, word: DataFrame, window: int = 3, k: int = 10) -> DataFrame:
    """Top terms at positions within ``window`` of any hit of the word (hits included, overlaps once).

    ``word`` is a one-row DataFrame with column ``word``.
    """
    staged = attach_totals(docs.select("tokens"), word.select("word"))
    idx = F.sequence(F.lit(0), F.size("tokens") - 1)
    hits = F.filter(idx, lambda i: F.col("tokens")[i] == F.col("word"))
    staged = staged.filter(F.size("tokens") > 0).withColumn("_hits", hits).filter(F.size("_hits") > 0)
    ctx = F.filter(idx, lambda j: F.exists(F.col("_hits"), lambda h: F.abs(h - j) <= window))
    terms = staged.select(F.explode(F.transform(ctx, lambda j: F.col("tokens")[j])).alias("term"))
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counted, [F.desc("count"), F.asc("term")], k).select("rank", "term", "count")


def class_top_bigrams(docs: DataFrame, k: int = 20, label: str = "final_label") -> DataFrame:
    grams = docs.select(label, F.explode(tx.bigrams(F.col("tokens"))).alias("bigram"))
    counted = grams.groupBy(label, "bigram").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counted, [label], [F.desc("count"), F.asc("bigram")], k)
    return ranked.select(label, "rank", "bigram", "count")


def collocations(docs: DataFrame, min_count: int = 5, k: int = 15, label: str = "final_label") -> DataFrame:
    """Per class, adjacent word pairs ranked by log odds ratio lambda with its z score.

    Cells: n11 pairs (w1, w2); n10 pairs starting w1 not followed by w2; n01
    pairs ending w2 not preceded by w1; n00 the rest; each plus 0.5.  Marginal
    totals are taken before the count filter.
    """
    pairs = docs.select(label, F.explode(tx.adjacent_pairs(F.col("tokens"))).alias("p")).select(
        label, F.col("p.w1").alias("w1"), F.col("p.w2").alias("w2")
    )
    n11 = pairs.groupBy(label, "w1", "w2").agg(F.count(F.lit(1)).alias("count"))
    first = n11.groupBy(label, "w1").agg(F.sum("count").alias("_n1"))
    second = n11.groupBy(label, "w2").agg(F.sum("count").alias("_n2"))
    total = n11.groupBy(label).agg(F.sum("count").alias("_N"))
    kept = n11.filter(F.col("count") >= min_count)
    s = kept.join(first, [label, "w1"]).join(second, [label, "w2"]).join(F.broadcast(total), label)
    c11 = F.col("count") + 0.5
    c10 = F.col("_n1") - F.col("count") + 0.5
    c01 = F.col("_n2") - F.col("count") + 0.5
    c00 = F.col("_N") - F.col("_n1") - F.col("_n2") + F.col("count") + 0.5
    lam = F.log(c11 * c00 / (c10 * c01))
    z = lam / F.sqrt(1 / c11 + 1 / c10 + 1 / c01 + 1 / c00)
    s = s.withColumn("lambda", lam).withColumn("z", z).withColumn("collocation", F.concat_ws(" ", "w1", "w2"))
    ranked = top_k_per_group(s, [label], [F.desc("lambda"), F.desc("z"), F.asc("collocation")], k)
    return ranked.select(label, "rank", "collocation", F.col("count").cast("long"), "lambda", "z")
