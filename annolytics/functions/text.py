"""Text patterns and column expressions for cleaning and tokenising posts."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Processed tokens: optional '#', a run of letters, digits or '_', then any
# number of (apostrophe, curly apostrophe or hyphen, then such a run).
TOKEN_PATTERN = r"#?[\p{L}\p{N}_]+(?:['’-][\p{L}\p{N}_]+)*"
# Lexicon words: maximal runs of letters and apostrophes.
LEXICON_WORD_PATTERN = r"[\p{L}']+"
# Sentences: a run of non-terminal characters with the run of marks after it.
SENTENCE_PATTERN = r"[^.!?]+[.!?]*"
# Word characters for whole-word matching.
WORD_CHARS = r"\p{L}\p{N}_"
DIGITS_ONLY = r"^\p{Nd}+$"


@pandas_udf(T.StringType())
def _unescape(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else html.unescape(t))


def decode_entities(col: Column) -> Column:
    """Decode named, decimal and hex HTML entities (Arrow-batched; only texts holding '&' change)."""
    return _unescape(col)


def clean_text(col: Column) -> Column:
    """Remove tags, decode entities, replace mentions and links, add a space after inner dots.

    In order: every ``<...>`` tag is removed; entities are decoded; ``@`` with a
    run of letters, digits or ``_`` becomes ``USER``; ``http`` and the non-space
    run after it becomes ``URL``; a ``.`` directly followed by a non-space gets
    one space after it, pairs matched left to right (so ``a...b`` becomes
    ``a. .. b``).  Case, emoji and other white space stay.
    """
    s = F.regexp_replace(col, r"<[^>]*>", "")
    s = decode_entities(s)
    s = F.regexp_replace(s, r"@[\p{L}\p{N}_]+", "USER")
    s = F.regexp_replace(s, r"http\S+", "URL")
    return F.regexp_replace(s, r"\.(\S)", ". $1")


def raw_tokens(clean: Column) -> Column:
    """Ordered token matches of the lower-cased cleaned text."""
    return F.regexp_extract_all(F.lower(clean), F.lit(TOKEN_PATTERN), 0)


def lexicon_words(text: Column) -> Column:
    """Distinct lexicon words of the lower-cased raw text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(LEXICON_WORD_PATTERN), 0))


def sentences(text: Column) -> Column:
    """Ordered sentences: runs of non-marks with their marks, trimmed, blanks dropped."""
    parts = F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)
    trimmed = F.transform(parts, lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.filter(trimmed, lambda s: s != "")


def adjacent_pairs(tokens: Column) -> Column:
    """Array of (w1, w2) structs of adjacent tokens; empty below two tokens."""
    n = F.size(tokens)
    zipped = F.arrays_zip(F.slice(tokens, 1, n - 1).alias("w1"), F.slice(tokens, 2, n - 1).alias("w2"))
    empty = F.array().cast("array<struct<w1:string,w2:string>>")
    return F.when(n >= 2, zipped).otherwise(empty)


def bigrams(tokens: Column, sep: str = "_") -> Column:
    """Adjacent tokens joined by ``sep``, in order; empty below two tokens."""
    return F.transform(adjacent_pairs(tokens), lambda p: F.concat(p["w1"], F.lit(sep), p["w2"]))


def whole_word_pattern(word: str) -> str:
    """Regex matching ``word`` literally with no word character directly before or after."""
    return rf"(?<![{WORD_CHARS}])\Q{word}\E(?![{WORD_CHARS}])"


def has_whole_word(text: Column, word: str) -> Column:
    """Whether ``text`` holds ``word`` with no word character beside it.

    The plain search comes first, as it is far cheaper and most texts lack the word.
    """
    return text.contains(word) & text.rlike(whole_word_pattern(word))


def white_space_pieces(text: Column) -> Column:
    """Pieces of a split on white-space runs: a leading run yields an empty piece, a trailing run none."""
    n = F.size(F.split(text, r"\s+", -1))
    trailing = F.when(text.rlike(r"\s$"), 1).otherwise(0)
    return F.when(text == "", F.lit(0)).otherwise(n - trailing).cast("long")


def words(text: Column) -> Column:
    """Non-empty white-space separated words."""
    return F.filter(F.split(text, r"\s+", -1), lambda w: w != "")


def char_count(text: Column, chars: str) -> Column:
    """Occurrences of the single characters in ``chars``."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"[{chars}]", ""))).cast("long")
