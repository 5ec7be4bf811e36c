"""Lookup tables: lexicons, stop words, stems and country regions.

Lookups do not grow with the annotation tables, but their size is still checked
before they are broadcast: a lookup above ``max_rows`` is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.sources.annotations import read_table

BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def collect_bounded(df: DataFrame, column: str, max_rows: int = 100_000) -> list:
    """Values of one column of a small table, refusing tables above ``max_rows``."""
    rows = df.select(column).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup has more than {max_rows} rows; join it instead")
    return [r[0] for r in rows]


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words").select("word").dropna().distinct()


def word_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_stems").select("token", "stem").dropna()


def sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon").select("word", "valence").dropna()


def emotion_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emotion_lexicon").select("word", "emotion").dropna().distinct()


def country_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_regions").select("country", "region").dropna()
