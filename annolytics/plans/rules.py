"""Association rules from rater demographics and post words to the label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.operators import rules as rl
from annolytics.operators import text as text_ops
from annolytics.plans.consensus import train_rows
from annolytics.sources.lookups import stop_words, word_stems


def annotation_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One item set per labelled training annotation: demographics, label and processed tokens."""
    rows = train_rows(spark, data_dir)
    docs = text_ops.process_tokens(rows.select("text").distinct(), stop_words(spark, data_dir), word_stems(spark, data_dir))
    keyed = text_ops.with_doc_key(rows)
    return rl.build_transactions(keyed, docs.select("doc_key", "tokens"))


def label_rule_mining(spark: SparkSession, data_dir: str, max_len: int = 3) -> DataFrame:
    """Rules of at most three demographic or word items predicting YES or NO (support 0.005, confidence 0.6)."""
    return rl.mine_label_rules(annotation_transactions(spark, data_dir), 0.005, 0.6, max_len)


def top_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest label rules by lift: overall, with a demographic item, and demographic rules predicting NO."""
    return rl.top_rules(label_rule_mining(spark, data_dir))


