"""The model-ready per-post feature table, identical in columns for every split.

Everything learnt from data (keyword list, collocations, rater statistics) is
fitted on training rows only and then applied to every split.  Bad numbers
(null, NaN, infinities) become 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.functions import text as tx
from annolytics.operators import demographics as demo
from annolytics.operators import features as feat
from annolytics.operators import prep
from annolytics.operators import profiles
from annolytics.operators import text as text_ops
from annolytics.operators.ordering import attach_totals
from annolytics.plans.consensus import labelled_rows, train_votes
from annolytics.plans.corpus import voted_docs
from annolytics.plans.demographics import all_rows
from annolytics.plans.model_prep import FEATURE_COLUMNS
from annolytics.session import cut_lineage
from annolytics.sources.lookups import emotion_lexicon, sentiment_lexicon, stop_words, word_stems

PANEL_COLUMNS = ["prop_age_18_22", "prop_doctorate", "prop_algeria", "middle_eastern"]
RATER_STAT_COLUMNS = ["mean_label", "label_variance", "label_entropy"]
AGG_COLUMNS = [f"agg_{c}" for c in RATER_STAT_COLUMNS]
RULE_COLUMNS = ["rule_word_doctorate_high", "rule_pair", "rule_word_doctorate_low", "rule_word_no_middle_eastern",
                "rule_pair_2"]
EMOTION_SUMMARY_COLUMNS = ["neg_pos_ratio", "emotional_complexity"]


@dataclass
class FeatureSpec:
    """What the feature table learnt from training data."""

    keywords: list[str]
    collocation_classes: list[str]
    columns: list[str]


def keyword_terms(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` significant training terms with the largest |chi2|, which become the keyword flag features.

    Columns: rank, term, signed chi-square (positive when the term is
    over-used in posts voted yes), p-value and the term's token counts in
    yes and no posts.  Ties on |chi2| go to the smaller term.
    """
    return _keyword_table(voted_docs(spark, data_dir), k)


def _keyword_table(docs: DataFrame, k: int) -> DataFrame:
    key = text_ops.keyness(text_ops.term_occurrences(docs), docs, "yes").filter(F.col("significant"))
    top = text_ops.top_k(key, [F.desc(F.abs("chi2")), F.asc("term")], k)
    return top.select("rank", "term", "chi2", "p_value", "yes_count", "no_count")


def keyness_keywords(spark: SparkSession, data_dir: str, k: int = 30, docs: DataFrame | None = None) -> list[str]:
    """The keyword list of :func:`keyword_terms` in rank order (at most ``k`` terms read on the driver).

    ``docs`` optionally passes already processed voted posts.
    """
    docs = voted_docs(spark, data_dir) if docs is None else docs
    return [r["term"] for r in _keyword_table(docs, k).orderBy("rank").collect()]


def post_fold(folds: int, seed: int) -> F.Column:
    """The fold of a post, 0 to ``folds`` - 1, from a seeded hash."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_key")), F.lit(folds)).cast("int")


def log_odds_weights(docs: DataFrame, label: str = "final_label", target: str = "yes", folds: int = 5,
                     seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Laplace-smoothed per-term log ratio of token shares in target posts to the others.

    Returns (weights over all training posts, out-of-fold weights per
    (term, fold)), folds being seeded hashes of the post; a training post is
    scored with the weights of the folds it is not in, so its own label never
    feeds its score.
    """
    uses = docs.select((F.col(label) == target).alias("_is"), post_fold(folds, seed).alias("fold"), F.explode("tokens").alias("term"))
    per = uses.groupBy("term", "fold").agg(F.count_if("_is").alias("_a"), F.count_if(~F.col("_is")).alias("_b"))
    per_term = per.groupBy("term").agg(F.sum("_a").alias("_sa"), F.sum("_b").alias("_sb"))
    fold_tot = per.groupBy("fold").agg(F.sum("_a").alias("_fa"), F.sum("_b").alias("_fb"))
    totals = per_term.agg(F.sum("_sa").alias("_ta"), F.sum("_sb").alias("_tb"), F.count(F.lit(1)).alias("_v"))

    def weight(a, b, ta, tb):
        return F.log((a + 1) / (ta + F.col("_v"))) - F.log((b + 1) / (tb + F.col("_v")))

    full = attach_totals(per_term, totals).select("term", weight(F.col("_sa"), F.col("_sb"), F.col("_ta"), F.col("_tb")).alias("w"))
    grid = per_term.select("term", "_sa", "_sb", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"))
    oof = grid.join(per, ["term", "fold"], "left").join(F.broadcast(fold_tot), "fold", "left")
    oof = attach_totals(oof, totals).select(
        "term", "fold",
        weight(F.col("_sa") - F.coalesce("_a", F.lit(0)), F.col("_sb") - F.coalesce("_b", F.lit(0)),
               F.col("_ta") - F.coalesce("_fa", F.lit(0)), F.col("_tb") - F.coalesce("_fb", F.lit(0))).alias("w"),
    )
    return full, oof


def log_odds_score(posts: DataFrame, weights: tuple[DataFrame, DataFrame], train_docs: DataFrame, stop, stems, folds: int = 5,
                   seed: int = 7) -> DataFrame:
    """(doc_key, text_log_odds): summed term weights over each post's distinct processed tokens.

    A post without weighed tokens has no row.  Training posts (those of ``train_docs``) use out-of-fold weights,
    whose ``folds`` and ``seed`` are those of :func:`log_odds_weights`.
    """
    full, oof = weights
    docs = text_ops.process_tokens(posts, stop, stems)
    in_train = train_docs.select("doc_key", post_fold(folds, seed).alias("fold"))
    terms = docs.select("doc_key", F.explode(F.array_distinct("tokens")).alias("term")).join(in_train, "doc_key", "left")
    scored_out = terms.filter(F.col("fold").isNull()).join(full, "term")
    scored_in = terms.filter(F.col("fold").isNotNull()).join(oof.select("term", "fold", "w"), ["term", "fold"])
    return scored_out.select("doc_key", "w").unionByName(scored_in.select("doc_key", "w")).groupBy("doc_key").agg(
        F.sum("w").alias("text_log_odds"))


def _keyword_columns(words: list[str]) -> dict[str, F.Column]:
    low = F.lower(F.col("text"))
    return {f"kw_{i}": tx.has_whole_word(low, w).cast("int") for i, w in enumerate(words)}


def item_features(spark: SparkSession, data_dir: str, rater_stat_splits=("train",), keywords: list[str] | None = None,
                  panel_rows: DataFrame | None = None) -> tuple[DataFrame, FeatureSpec]:
    """(split, text) rows of all splits with every post feature, and the fitted spec.

    ``rater_stat_splits`` names the labelled splits whose rater statistics feed
    the ``agg_`` panel features.
    """
    rows = text_ops.with_doc_key(all_rows(spark, data_dir) if panel_rows is None else panel_rows)
    # Stored by doc_key, so that the joins below find the posts in place.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    posts = cut_lineage(rows.select("doc_key", "text").distinct().repartition(parts, "doc_key"))
    # The processed voted posts feed the keyword list, the collocations and the
    # log-odds weights; they are built once per run.
    vdocs = voted_docs(spark, data_dir).persist()
    words = keyness_keywords(spark, data_dir, docs=vdocs) if keywords is None else keywords
    classes = ["no", "yes"]

    lowered = F.lower(F.col("text"))
    phrases = text_ops.collocations(vdocs, min_count=5, k=15).select("final_label", "collocation").collect()  # k a class
    matched = {c: sum((lowered.contains(r["collocation"]).cast("int") for r in phrases if r["final_label"] == c), F.lit(0)) for c in classes}
    lex = sentiment_lexicon(spark, data_dir)
    odds = log_odds_score(posts, log_odds_weights(vdocs), vdocs, stop_words(spark, data_dir), word_stems(spark, data_dir))
    features = (
        posts.select("doc_key", "text", *feat.length_columns(), *feat.style_columns(), *[n.alias(f"coloc_{c}") for c, n in matched.items()],
                     *[flag.alias(name) for name, flag in _keyword_columns(words).items()])
        .join(feat.sentence_scores(posts, lex), "doc_key", "left")
        .join(feat.lexicon_hits(posts, lex, emotion_lexicon(spark, data_dir)), "doc_key", "left")
        .join(odds, "doc_key", "left")
        .fillna(0, feat.EMOTION_COLUMNS)
        .select("*", *feat.emotion_summary_columns()[:2])
    )

    stats_rows = labelled_rows(spark, data_dir).filter(F.col("split").isin(*rater_stat_splits))
    stats = profiles.rater_label_stats(stats_rows, ["annotator_id"])
    panel = ["split", "doc_key"]
    panels = demo.panel_demographics(rows, panel).join(
        demo.panel_feature_means(rows, stats, panel, "annotator_id", RATER_STAT_COLUMNS), panel)
    table = panels.join(features, "doc_key").select("*", *feat.rule_columns())
    columns = (
        FEATURE_COLUMNS + ["score", "text_log_odds"] + feat.EMOTION_COLUMNS + EMOTION_SUMMARY_COLUMNS + [f"coloc_{c}" for c in classes]
        + list(_keyword_columns(words)) + PANEL_COLUMNS + AGG_COLUMNS + RULE_COLUMNS
    )
    table = prep.sanitize(table.select("split", "text", *columns), columns)
    return table, FeatureSpec(words, classes, columns)


def item_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready features per (split, post text) for train, dev and test."""
    table, _ = item_features(spark, data_dir)
    return table


def labelled_posts(spark: SparkSession, data_dir: str, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (voted posts) and dev rows (dev voted posts) of a feature table, with ``y``."""
    from annolytics.plans.consensus import dev_majority_vote

    tv = train_votes(spark, data_dir).select("text", (F.col("final_label") == "yes").cast("int").alias("y"))
    dv = dev_majority_vote(spark, data_dir).select("text", (F.col("final_label") == "yes").cast("int").alias("y"))
    train = table.filter(F.col("split") == "train").join(tv, "text")
    dev = table.filter(F.col("split") == "dev").join(dv, "text")
    return train, dev
