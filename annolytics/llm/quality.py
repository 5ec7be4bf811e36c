"""Line-first quality rules.

Every line is judged on its own (punctuation, navigation, boilerplate); failing
lines are removed, and a document is rejected when too much of its text went
with them.  Word statistics of the whole text add a plain floor below that.
Everything is a projection of the document's own row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.llm.text import documents, let, words

# Marks that rarely occur in prose.
SYMBOLS = "[#*$%&|<>]"
# A sentence end: a mark after a letter, digit or closing sign.
SENTENCE_END = "[\\p{L}\\p{N})\\]\"'»”][.!?…。]"
# Separators of menus, breadcrumbs and table rows.
NAVIGATION = " [|»›•·>] ?|\\|$"
# Phrases of page furniture, in lower case.
BOILERPLATE = (
    "accept all cookies|we use cookies|this website uses cookies|enable javascript|javascript is disabled|"
    "terms of use|terms of service|privacy policy|all rights reserved|sign up for our newsletter|"
    "subscribe to our newsletter|click here to|skip to content|share on facebook|share on twitter|lorem ipsum"
)
WINDOW = 8


def repeated_words(tokens: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur twice or more, first occurrence included.

    Windows are compared by 64-bit hash.  Only texts with a repeated hash sort them.
    """
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            last = F.size(s) - 1
            twice = F.filter(s, lambda x, k: ((k > 0) & (F.get(s, F.greatest(k - 1, F.lit(0)))["h"] == x["h"]))
                             | ((k < last) & (F.get(s, F.least(k + 1, last))["h"] == x["h"])))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            let(ordered, starts), zero,
            lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")),
            lambda a: a["n"])

    def of_hashes(h: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW)))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    hashes = F.transform(tokens, lambda t: F.xxhash64(t))
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(let(hashes, of_hashes))


def line_passes(line: Column) -> Column:
    """Whether a line with words reads as prose rather than as page furniture."""
    size = F.char_length(line)
    return (
        # punctuation: a sentence end somewhere, few symbols, few doubled marks
        line.rlike(SENTENCE_END)
        & (F.regexp_count(line, F.lit(SYMBOLS)) * 20 <= size)
        & (F.regexp_count(line, F.lit("[!?]{2,}")) * 40 <= size)
        # navigation: separators between short entries
        & (F.regexp_count(line, F.lit(NAVIGATION)) * 40 <= size)
        # boilerplate: a stock phrase in a short line
        & ~((size < 200) & F.lower(line).rlike(BOILERPLATE))
    )


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.5) -> DataFrame:
    """``docs`` with the columns ``cleaned`` (text of the passing lines) and the quality measures.

    Added: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lost_share,
    base_failed, kept.  ``kept`` is false for texts under 20 words, texts with over
    30 % repeated words, and texts whose removed lines hold over ``max_lost`` of the
    characters of all lines.  A null text counts as empty and is not kept.  Columns
    of those names in ``docs`` are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    tokens = words(body)
    counts = let(tokens, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    chars = lambda lines: F.aggregate(lines, F.lit(0), lambda a, x: a + F.char_length(x))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    by_line = let(lines, lambda all_lines: let(F.filter(all_lines, line_passes), lambda good: F.struct(
        (F.size(all_lines) - F.size(F.array_distinct(all_lines))).cast("long").alias("n_dup_lines"),
        F.array_join(good, "\n").alias("cleaned"),
        (1 - chars(good) / F.greatest(chars(all_lines), F.lit(1))).alias("lost_share"))))
    # One struct per row out of explode(): a later filter would otherwise compute all of it twice.
    names = ("n_words", "word_chars", "n_repeat_words", "n_dup_lines", "cleaned", "lost_share")
    judged = docs.select("*", F.explode(F.array(F.struct(
        counts.alias("counts"), by_line.alias("lines"), F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols")))).alias("__judged"))
    judged = judged.withColumns({"n_symbols": F.col("__judged.n_symbols")} | {
        name: F.col(f"__judged.{'counts' if i < 3 else 'lines'}.{name}") for i, name in enumerate(names)}).drop("__judged")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost_share") <= max_lost))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return clean_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                    "base_failed", "kept", "lost_share")
