"""Secret scans with corpus-wide ownership frequency.

Patterns find spans in every text: assignments to names such as ``password``,
access keys, hexadecimal strings, and generic tokens that mix letters and digits.
The hashes of the found values are then counted by distinct repositories and
owners over the whole corpus.  A value that many owners hold is a copied example;
one that a single owner holds looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annolytics.llm.text import documents, let
from annolytics.session import work_dir

NAMES = "(?i:password|passwd|secret|token|api_?key)"
ASSIGN = NAMES + "[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
# Runs of 16 and more, and keys of 18 and more characters; shorter ones cannot start a longer one further on.
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
# Tokens with a digit and letters, as service keys and signed tokens have them.
GENERIC = "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}"
KINDS = ("assign", "access", "hex", "generic")
GROUP = 128  # matches placed one after the other
SPAN = "struct<start:int,end:int,kind:int,value:string>"


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points; ``value`` is the matched text.

    Positions are running sums of the lengths of matches and of the gaps before them:
    first over groups of ``GROUP`` matches, then inside each group, so that no long
    array grows step by step.
    """
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast(f"array<{SPAN}>")
    length = lambda m: F.char_length(m["gap"]) + F.char_length(m["value"])

    def group_spans(group: Column, start: Column) -> Column:
        step = lambda a, m: F.struct(
            (a["at"] + length(m)).alias("at"),
            F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.char_length(m["gap"])).alias("start"), (a["at"] + length(m)).alias("end"), F.lit(kind).alias("kind"),
                m["value"].alias("value")))).cast(f"array<{SPAN}>").alias("spans"))
        return F.aggregate(group, F.struct(start.alias("at"), none.alias("spans")), step, lambda a: a["spans"])

    def placed(groups: Column) -> Column:
        sizes = F.transform(groups, lambda group: F.aggregate(group, F.lit(0), lambda n, m: n + length(m)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))
        return let(starts, lambda s: F.flatten(F.transform(groups, lambda group, i: group_spans(group, F.get(s, i)))))

    pieces = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(text.rlike(pattern), let(pieces, lambda p: let(grouped(p), placed))).otherwise(none)


def grouped(items: Column) -> Column:
    """``items``, an array with at least one entry, as arrays of ``GROUP`` of them."""
    return F.transform(F.sequence(F.lit(1), F.size(items), F.lit(GROUP)), lambda first: F.slice(items, first, GROUP))


def candidate_spans(text: Column) -> Column:
    """All spans of a text, by start and then kind; an assignment's value is what is assigned."""
    assigned = F.filter(
        F.transform(matches(text, ASSIGN, 0), lambda s: s.withField("value", F.regexp_extract(s["value"], ASSIGN, 1))),
        lambda s: F.char_length(s["value"]) >= 12)
    return F.array_sort(F.concat(assigned, matches(text, ACCESS, 1), matches(text, HEX, 2), matches(text, GENERIC, 3)))


def scan_secrets(docs: DataFrame, text: str = "text", repository: str = "source", max_owners: int = 2,
                 owners_from: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``spans``: array of (start, end, kind, owners, repositories, live, past), by start and kind.

    ``past`` is the furthest end of earlier live spans, 0 without any.  Owners are the part of ``repository`` before its first slash.  ``live`` is true
    for values that at most ``max_owners`` owners hold.  A null text has no spans; a
    null repository counts as one of its own.  A column ``spans`` in ``docs`` is replaced.
    Documents of ``owners_from``, if given, count as holders besides those of ``docs``.
    """
    candidates = candidate_spans(F.coalesce(F.col(text), F.lit("")))
    more = owners_from.select(F.col(repository), candidates.alias("spans")) if owners_from is not None else None
    return judge_spans(docs.withColumn("spans", candidates), repository, max_owners, more)


def held_values(found: DataFrame, repository: str) -> DataFrame:
    """Distinct (hash, repository) of the values in ``spans``; a widely copied value combines before the shuffle."""
    return found.select(F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"), F.explode("spans").alias("s")).select(
        F.sha2("s.value", 256).alias("hash"), "repository").distinct()


def judge_spans(found: DataFrame, repository: str = "source", max_owners: int = 2, more: DataFrame | None = None) -> DataFrame:
    """``found``, with candidate ``spans``, with the spans judged by who holds their values (see ``scan_secrets``).

    ``more`` holds the spans of further documents.

    The table is written to the shared folder, so that its row numbers stay.
    """
    spark = found.sparkSession
    folder = work_dir(spark, "secrets")
    found.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    found = rows.filter(F.size("spans") > 0).select("__row", F.explode("spans").alias("s")).select(
        "__row", "s.start", "s.end", "s.kind", F.sha2("s.value", 256).alias("hash"))
    held = held_values(rows, repository)
    if more is not None:
        held = held.unionByName(held_values(more, repository)).distinct()
    owners = (held.groupBy("hash", F.substring_index("repository", "/", 1).alias("owner")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories")))
    earlier = Window.partitionBy("__row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    judged = found.join(owners, "hash").withColumn("live", F.col("owners") <= max_owners).withColumn(
        "past", F.coalesce(F.max(F.when(F.col("live"), F.col("end"))).over(earlier), F.lit(0)))
    judged = judged.groupBy("__row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "end", "kind", "owners", "repositories", "live", "past"))).alias("judged"))
    none = F.array().cast(judged.schema["judged"].dataType)
    return (rows.drop("spans").join(judged, "__row", "left")
            .withColumn("spans", F.coalesce("judged", none)).drop("judged", "__row"))


def redact(docs: DataFrame, text: str = "text", mark: str = "<secret>", repository: str = "source",
           owners_from: DataFrame | None = None) -> DataFrame:
    """``docs`` with every live-looking secret in ``text`` replaced by ``mark``; other texts stay as they are.

    A span that begins inside an earlier one only prolongs it.  ``owners_from`` is a
    larger table whose documents count as holders of a value too, such as the one that
    ``docs`` was deduplicated from.
    """
    found = scan_secrets(docs.drop("spans"), text, repository, owners_from=owners_from)
    live = F.filter("spans", lambda s: s["live"])
    heads = F.filter(live, lambda s: s["start"] >= s["past"])

    def kept(group: Column) -> Column:
        # The text before each secret, cut from the part of the text that the group covers.
        first = F.get(group, F.lit(0))["past"]
        part = F.substring(F.col(text), first + 1, F.element_at(group, -1)["start"] - first)
        return let(part, lambda p: F.transform(group, lambda s: F.substring(p, s["past"] - first + 1, s["start"] - s["past"])))

    rest = F.substring(F.col(text), F.array_max(F.transform(live, lambda s: s["end"])) + 1, F.char_length(text))
    pieces = F.concat(let(heads, lambda h: F.flatten(F.transform(grouped(h), kept))), F.array(rest))
    return found.withColumn(text, F.when(F.size(live) > 0, F.array_join(pieces, mark)).otherwise(F.col(text))).select(docs.columns)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: base patterns, and generic tokens that look live."""
    found = judge_spans(documents(spark, data_dir).select(
        "doc_id", "source", candidate_spans(F.coalesce("text", F.lit(""))).alias("spans")))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    kept = F.filter("spans", lambda s: (s["kind"] < 3) | s["live"])
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(kept).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda s: ~s["live"])).cast("long").alias("n_copied"))
