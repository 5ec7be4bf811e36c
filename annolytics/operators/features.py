"""Per-post features read from the raw text: keywords, collocations, length,
sentences, style, lexicon sentiment and emotions, and rule flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annolytics.functions import text as tx
from annolytics.operators.ordering import attach_totals
from annolytics.operators.text import with_doc_key
from annolytics.sources.lookups import bounded_broadcast

# The eight emotions in tie-break order, then the two polarities.
EMOTIONS = ["anger", "anticipation", "disgust", "fear", "joy", "sadness", "surprise", "trust"]
POLARITIES = ["negative", "positive"]
EMOTION_COLUMNS = EMOTIONS + POLARITIES


def keyword_flags(posts: DataFrame, words: list[str], text: str = "text") -> DataFrame:
    """(text, word, flag): 1 when the lower-cased text holds ``word`` with no word character beside it."""
    lowered = F.lower(F.col(text))
    flags = F.array(
        *[F.struct(F.lit(w).alias("word"), tx.has_whole_word(lowered, w).cast("int").alias("flag")) for w in words]
    )
    if not words:
        return posts.select(text).limit(0).select(text, F.lit(None).cast("string").alias("word"), F.lit(0).alias("flag"))
    return posts.select(text, F.explode(flags).alias("_f")).select(text, "_f.word", "_f.flag")


def collocation_flags(posts: DataFrame, phrases: DataFrame, text: str = "text", label: str = "final_label") -> DataFrame:
    """Substring flag of each fitted (class, phrase) in the lower-cased text, plus matches per class.

    ``phrases`` is the fitted collocation table (at most k rows per class) and is
    broadcast; every post meets every phrase, as the output has one row per pair.
    """
    ph = phrases.select(label, "collocation")
    staged = attach_totals(posts.select(text), ph)
    flagged = staged.withColumn("flag", F.lower(F.col(text)).contains(F.col("collocation")).cast("int"))
    counts = flagged.groupBy(text, label).agg(F.sum("flag").cast("long").alias("class_count"))
    return flagged.join(counts, [text, label]).select(text, label, "collocation", "flag", "class_count")


def length_columns(text: str = "text") -> list[Column]:
    return [F.length(F.col(text)).cast("long").alias("char_count"), tx.white_space_pieces(F.col(text)).alias("word_count")]


def length_features(posts: DataFrame, text: str = "text") -> DataFrame:
    return posts.select(text, *length_columns(text))


def post_sentences(posts: DataFrame, text: str = "text") -> DataFrame:
    exploded = posts.select(text, F.posexplode(tx.sentences(F.col(text))).alias("pos", "sentence"))
    return exploded.select(text, (F.col("pos") + 1).cast("int").alias("pos"), "sentence")


def style_columns(text: str = "text") -> list[Column]:
    """Mean word length, words per sentence, type-token ratio, ? and ! counts, ASCII capital share."""
    t = F.col(text)
    w = tx.words(t)
    n = F.size(w)
    total_len = F.aggregate(w, F.lit(0).cast("long"), lambda acc, x: acc + F.length(x))
    n_sent = F.size(tx.sentences(t))
    letters = F.length(F.regexp_replace(t, "[^A-Za-z]", ""))
    caps = F.length(F.regexp_replace(t, "[^A-Z]", ""))
    return [
        F.when(n > 0, total_len / n).otherwise(0.0).alias("avg_word_length"),
        F.when(n_sent > 0, n / n_sent).otherwise(0.0).alias("avg_sentence_length"),
        F.when(n > 0, F.size(F.array_distinct(w)) / n).otherwise(0.0).alias("lexical_diversity"),
        tx.char_count(t, r"?").alias("question_marks"),
        tx.char_count(t, r"!").alias("exclamation_marks"),
        F.when(letters > 0, caps / letters).otherwise(0.0).alias("capital_ratio"),
    ]


def style_features(posts: DataFrame, text: str = "text") -> DataFrame:
    return posts.select(text, *style_columns(text))


def _word_scores(keyed: DataFrame, key_cols: list[str], source: str, lexicon: DataFrame) -> DataFrame:
    """Exact summed valence of the distinct lexicon words of ``source`` per ``key_cols``."""
    exploded = keyed.select(*key_cols, F.explode(tx.lexicon_words(F.col(source))).alias("word"))
    scored = exploded.join(bounded_broadcast(lexicon.select("word", "valence")), "word")
    return scored.groupBy(*key_cols).agg(F.sum("valence").alias("score"))


def sentiment_score(posts: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """Sum of valence over the distinct lexicon words of each post; 0 with no match."""
    keyed = with_doc_key(posts.select(text), text)
    scores = _word_scores(keyed, ["doc_key"], text, lexicon)
    out = keyed.join(scores, "doc_key", "left")
    return out.select(text, F.coalesce("score", F.lit(0)).cast("decimal(16,3)").alias("score"))


def sentence_scores(keyed: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """Variance, range and shift of sentence scores, and all-positive / all-negative / mixed flags, per ``doc_key``.

    A post without sentences has no row.
    """
    sents = keyed.select("doc_key", F.posexplode(tx.sentences(F.col(text))).alias("pos", "sentence"))
    scores = _word_scores(sents, ["doc_key", "pos"], "sentence", lexicon)
    full = sents.join(scores, ["doc_key", "pos"], "left").withColumn("s", F.coalesce("score", F.lit(0)).cast("decimal(16,3)"))
    sd = F.col("s").cast("double")
    per_doc = full.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.var_samp(sd).alias("_var"),
        (F.max("s") - F.min("s")).cast("double").alias("_range"),
        (F.max_by("s", "pos") - F.min_by("s", "pos")).cast("double").alias("_shift"),
        F.min("s").alias("_min"),
        F.max("s").alias("_max"),
    )
    two = F.col("_n") >= 2
    return per_doc.select(
        "doc_key",
        F.when(two, F.col("_var")).otherwise(0.0).alias("sentiment_variance"),
        F.when(two, F.col("_range")).otherwise(0.0).alias("sentiment_range"),
        F.when(two, F.col("_shift")).otherwise(0.0).alias("sentiment_shift"),
        F.when(F.col("_min") > 0, 1).otherwise(0).alias("all_positive"),
        F.when(F.col("_max") < 0, 1).otherwise(0).alias("all_negative"),
        F.when((F.col("_max") > 0) & (F.col("_min") < 0), 1).otherwise(0).alias("mixed"),
    )


def sentiment_sequence(posts: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """The measures of :func:`sentence_scores` for every post; all 0 without a sentence."""
    keyed = with_doc_key(posts.select(text), text)
    scores = sentence_scores(keyed, lexicon, text)
    return keyed.join(scores, "doc_key", "left").drop("doc_key").fillna(0, scores.columns[1:])


def lexicon_hits(keyed: DataFrame, valences: DataFrame, emotions: DataFrame, text: str = "text") -> DataFrame:
    """Summed valence (``score``) and words of each emotion per ``doc_key``, from one pass over the distinct words.

    A post without a listed word has no row.
    """
    lexicon = valences.groupBy("word").agg(F.sum("valence").alias("valence")).join(
        emotions.groupBy("word").agg(F.collect_set("emotion").alias("emotions")), "word", "full")
    found = keyed.select("doc_key", F.explode(tx.lexicon_words(F.col(text))).alias("word")).join(bounded_broadcast(lexicon), "word")
    return found.groupBy("doc_key").agg(
        F.sum("valence").cast("double").alias("score"), *[F.count_if(F.array_contains("emotions", e)).alias(e) for e in EMOTION_COLUMNS])


def emotion_hits(posts: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """One row per text: for each of the ten emotions, the number of its distinct words linked to it.

    Words stay beside their text until they are counted, so that only whole posts are shuffled.
    """
    emotions = lexicon.groupBy("word").agg(F.collect_set("emotion").alias("emotions"))
    words = posts.select(text, F.explode_outer(tx.lexicon_words(F.col(text))).alias("word"))
    return words.join(bounded_broadcast(emotions), "word", "left").groupBy(text).agg(
        *[F.count_if(F.array_contains("emotions", e)).alias(e) for e in EMOTION_COLUMNS])


def emotion_counts(posts: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """(text, emotion, hits) for all ten emotions: distinct words of the post linked to each."""
    pairs = F.array(*[F.struct(F.lit(e).alias("emotion"), F.col(e).alias("hits")) for e in EMOTION_COLUMNS])
    return emotion_hits(posts, lexicon, text).select(text, F.explode(pairs).alias("_e")).select(text, "_e.*")


def emotion_summary_columns() -> list[Column]:
    """Negative-to-positive ratio, number of emotions present and dominant emotion (first in order on ties)."""
    arr = F.array(*[F.col(e) for e in EMOTIONS])
    names = F.array(*[F.lit(e) for e in EMOTIONS])
    top = F.array_max(arr)
    dominant = F.when(top > 0, F.element_at(names, F.array_position(arr, top).cast("int"))).otherwise(F.lit("none"))
    return [
        F.when(F.col("positive") == 0, F.col("negative").cast("double"))
        .otherwise(F.col("negative") / F.col("positive"))
        .alias("neg_pos_ratio"),
        F.size(F.filter(arr, lambda x: x > 0)).cast("int").alias("emotional_complexity"),
        dominant.alias("dominant_emotion"),
    ]


def emotion_summary(wide: DataFrame, text: str = "text") -> DataFrame:
    return wide.select(text, *emotion_summary_columns())


# Words of the five panel rule flags: a word with a high doctorate share, a
# word pair, a word with a low doctorate share, a word with no Middle Eastern
# rater, and a second pair sharing the pair's second word.
RULE_WORDS = {"w1": "whore", "w2": "hate", "w3": "women", "w4": "bitch", "w5": "rape", "w6": "like"}


def rule_columns(words: dict | None = None, text: str = "text") -> list[Column]:
    """Five 0/1 rules joining case-insensitive substrings with panel doctorate share and Middle Eastern flag."""
    w = {**RULE_WORDS, **(words or {})}
    low = F.lower(F.col(text))

    def has(key):
        return low.contains(w[key].lower())

    doc = F.col("prop_doctorate")
    return [
        (has("w1") & F.coalesce(doc > 0.30, F.lit(False))).cast("int").alias("rule_word_doctorate_high"),
        (has("w2") & has("w3")).cast("int").alias("rule_pair"),
        (has("w4") & F.coalesce(doc < 0.20, F.lit(False))).cast("int").alias("rule_word_doctorate_low"),
        (has("w5") & (F.col("middle_eastern") == 0)).cast("int").alias("rule_word_no_middle_eastern"),
        (has("w6") & has("w3")).cast("int").alias("rule_pair_2"),
    ]


def rule_flags(panels: DataFrame, words: dict | None = None, text: str = "text", keys: tuple = ("split",)) -> DataFrame:
    return panels.select(*keys, text, *rule_columns(words, text))
