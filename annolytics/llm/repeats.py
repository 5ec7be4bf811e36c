"""Removal of long byte strings that the corpus holds more than once.

Every string of ``LEAST`` bytes belongs to the smallest hash of the short grams in
it, so equal strings share that key wherever they start, and neighbours mostly do
too: texts fall into windows of strings with one key.  Keys whose gram occurs once cannot
repeat.  For the others the windows' distinct bytes, with their number of
occurrences, meet in groups of bounded size, where intervals of equal strings are
expanded backwards over the preceding blocks, as on a Burrows-Wheeler transform:
breadth first, each step makes the common prefix one block longer, intervals with a
single occurrence end, and at ``LEAST`` bytes the rest repeats.  Blocks are named by
hash, so no suffixes are sorted.  The strings of a key with more than ``CROWD``
distinct windows are counted one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.llm.arrays import mix, slices, utf8
from annolytics.llm.text import documents
from annolytics.session import work_dir

LEAST = 400  # bytes of a repeated string
GRAM = 128  # bytes of the hashed grams
BLOCK = 100  # bytes added to the common prefix in each step
GROUP = 2 << 20  # bytes of windows compared in one group
CROWD = 2000  # distinct windows of a key above which its strings are counted one by one
WINDOW = "text_key binary, start int, n int, key long, window long, grams int"


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of the ``size`` bytes from every position; ``size`` is a multiple of 4, at least 8."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data).tobytes(), strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    width = 8
    while width < size:
        step = min(width, size - width)
        longer = h[:len(h) - step] * np.uint64(0xD6E8FEB86659FD93)
        longer ^= longer >> np.uint64(32)
        longer += h[step:]
        h, width = longer, width + step
    return mix(h)


def lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the ``size`` values from every position."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values, width = np.minimum(values[:len(values) - step], values[step:]), width + step
    return values


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows of strings with one key: text, start in ``data``, number of strings, key, grams with that hash."""
    grams = gram_hashes(data, GRAM)
    keys = lowest(grams, LEAST - GRAM + 1)
    long = np.flatnonzero(np.diff(offsets) >= LEAST)
    if not len(long):
        return (np.zeros(0, np.int64),) * 5
    begins = np.zeros(len(keys) + 1, bool)
    begins[1:-1] = keys[1:] != keys[:-1]
    begins[offsets[long]] = True
    ends = offsets[long + 1] - LEAST + 1  # behind the last string of each text
    begins[ends] = True
    at = np.flatnonzero(begins)
    stop = np.append(at[1:], len(keys))
    text = np.searchsorted(offsets, at, side="right") - 1
    inside = at <= offsets[text + 1] - LEAST
    text, at, n, key = text[inside], at[inside], (stop - at)[inside], keys[at[inside]]
    found = [np.count_nonzero(grams[a:b] == k) for a, b, k in zip(at.tolist(), (at + n + LEAST - GRAM).tolist(), key)]
    return text, at, n, key.view(np.int64), np.array(found, np.int32)


def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to the windows of each text: text_key, start, n, key and a hash of the window's bytes."""
    for whole in batches:
        for batch in slices(whole, 0):
            data, offsets = utf8(batch.column(0))
            text, at, n, key, grams = text_windows(data, offsets)
            view = memoryview(np.ascontiguousarray(data))
            bounds = offsets.tolist()
            names = {i: hashlib.sha256(view[bounds[i]:bounds[i + 1]]).digest()[:16] for i in set(text.tolist())}
            window = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(at.tolist(), (at + n + LEAST - 1).tolist())]
            yield pa.record_batch([
                pa.array([names[i] for i in text.tolist()], pa.binary()), pa.array((at - offsets[text]).astype(np.int32)),
                pa.array(n.astype(np.int32)), pa.array(key), pa.array(np.array(window, np.uint64).view(np.int64)),
                pa.array(grams, pa.int32())], ["text_key", "start", "n", "key", "window", "grams"])


def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, windows) to one row per window with its bytes."""
    for batch in batches:
        for text, windows in zip(batch.column(0), batch.column(1)):
            raw, windows = text.as_py().encode(), windows.as_py()
            yield pa.RecordBatch.from_pylist(
                [{**w, "bytes": raw[w["start"]:w["start"] + w["n"] + LEAST - 1]} for w in windows], schema=CUT)


CUT = pa.schema([("key", pa.int64()), ("window", pa.int64()), ("times", pa.int64()), ("crowded", pa.bool_()), ("bytes", pa.binary())])


def expand_intervals(table: pa.Table) -> pa.Table:
    """Runs (key, window, start, n) of the strings of ``LEAST`` bytes that occur twice or more in ``table``."""
    table = table.combine_chunks()
    content = table["bytes"].to_pylist()
    sizes = np.array([len(c) for c in content], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    window = np.repeat(np.arange(len(content)), sizes)
    times = table["times"].to_numpy()

    def repeated(place: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places, and numbers of their intervals, whose symbol occurs more than once."""
        _, interval = np.unique(symbol, return_inverse=True)
        more = np.bincount(interval, times[window[place]])[interval] > 1
        return place[more], interval[more]

    # Intervals of one block, then of one more before it, until the strings are long enough.
    block = gram_hashes(np.frombuffer(b"".join(content), np.uint8), BLOCK)
    place = np.flatnonzero(np.arange(len(block)) + BLOCK <= ends[window[:len(block)]])
    place, interval = repeated(place, block[place])
    symbols = np.full(len(block), -1, np.int64)
    symbols[place] = interval
    for _ in range(LEAST // BLOCK - 1):
        before = place - BLOCK
        going = before >= starts[window[place]]
        before, interval = before[going], interval[going]
        symbol = symbols[before]
        known = symbol >= 0
        place, interval = repeated(before[known], symbol[known] * len(block) + interval[known])
    place = np.sort(place)
    owner = window[place]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 1) | (np.diff(owner) != 0)])) if len(place) else place
    owner = owner[first]
    return pa.table({
        "key": table["key"].take(owner), "window": table["window"].take(owner),
        "from": pa.array((place[first] - starts[owner]).astype(np.int32)),
        "n": pa.array(np.diff(np.append(first, len(place))).astype(np.int32))})


def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of crowded windows with its 128-bit hash."""
    for batch in batches:
        for key, window, times, content in zip(*(batch.column(c).to_pylist() for c in ("key", "window", "times", "bytes"))):
            n = len(content) - LEAST + 1
            yield pa.record_batch([
                pa.array([xxhash.xxh3_128_digest(content[i:i + LEAST]) for i in range(n)]), pa.array([times] * n, pa.int64()),
                pa.array([key] * n, pa.int64()), pa.array([window] * n, pa.int64()), pa.array(range(n), pa.int32())],
                ["string", "times", "key", "window", "from"])


def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text_key, text, runs) to the text's bytes without those that repeated strings cover."""
    for batch in (part for whole in batches for part in slices(whole, 1)):
        rows = []
        for name, text, runs in zip(*(batch.column(i).to_pylist() for i in range(3))):
            raw, kept, at, spans = text.encode(), [], 0, 0
            end = -1
            for run in sorted(runs, key=lambda r: r["start"]):
                if run["start"] > end:
                    spans += 1
                    kept.append(raw[at:run["start"]])
                end = max(end, run["start"] + run["n"] + LEAST - 1)
                at = end
            kept.append(raw[at:])
            rest = b"".join(kept)
            rows.append({"text_key": name, "n_removed": len(raw) - len(rest), "n_spans": spans, "kept_bytes": rest})
        yield pa.RecordBatch.from_pylist(rows, schema=STRIPPED)


STRIPPED = pa.schema([("text_key", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_bytes", pa.binary())])


def text_key(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def repeated_runs(texts: DataFrame, folder: str) -> DataFrame:
    """Runs (text_key, start, n) of repeated strings in ``texts`` (text); ``folder`` takes tables in between."""
    spark = texts.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    windows = stored(texts.select("text").mapInArrow(find_windows, WINDOW), "windows")
    again = windows.groupBy("key").agg(F.sum("grams").alias("grams")).filter("grams > 1").select("key")
    shared = stored(windows.join(again, "key", "left_semi"), "shared")
    # One window stands for all with the same bytes.
    distinct = shared.groupBy("key", "window").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("text_key", "start")).alias("at"), F.first("n").alias("n"))
    crowds = distinct.groupBy("key").agg((F.count(F.lit(1)) > CROWD).alias("crowded"))
    chosen = (distinct.join(crowds, "key").groupBy("at.text_key").agg(
        F.collect_list(F.struct("at.start", "n", "key", "window", "times", "crowded")).alias("windows")))
    held = shared.select("text_key").distinct()
    stored(texts.select(text_key(F.col("text")).alias("text_key"), "text").join(held, "text_key", "left_semi")
           .dropDuplicates(["text_key"]), "texts")
    cut = stored(spark.read.parquet(f"{folder}/texts").join(chosen, "text_key").select("text", "windows").mapInArrow(
        cut_windows, "key long, window long, times long, crowded boolean, bytes binary"), "cut")
    size = cut.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    runs = (cut.filter("not crowded").groupBy(F.pmod(F.xxhash64("key"), F.lit(size // GROUP + 1)))
            .applyInArrow(expand_intervals, "key long, window long, from int, n int"))
    strings = cut.filter("crowded").mapInArrow(single_strings, "string binary, times long, key long, window long, from int")
    twice = strings.groupBy("string").agg(F.sum("times").alias("all")).filter("all > 1").select("string")
    runs = runs.unionByName(strings.join(twice, "string").select("key", "window", "from", F.lit(1).alias("n")))
    return shared.select("key", "window", "text_key", "start").join(runs, ["key", "window"]).select(
        "text_key", (F.col("start") + F.col("from")).alias("start"), "n")


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans and kept_bytes (null where nothing was removed).

    A byte goes if a string of ``LEAST`` bytes that covers it starts anywhere else too,
    in any row.  Texts are taken as UTF-8, null as empty; matches stay within a row.
    Columns of those names in ``docs`` are replaced.
    """
    folder = work_dir(docs.sparkSession, "repeats")
    body = F.coalesce(F.col(text), F.lit(""))
    runs = repeated_runs(docs.select(body.alias("text")), folder).groupBy("text_key").agg(
        F.collect_set(F.struct("start", "n")).alias("runs"))
    stripped = docs.sparkSession.read.parquet(f"{folder}/texts").join(runs, "text_key").select("text_key", "text", "runs").mapInArrow(
        strip, "text_key binary, n_removed long, n_spans long, kept_bytes binary")
    none = F.lit(0).cast("long")
    return (docs.drop("n_removed", "n_spans", "kept_bytes")
            .withColumns({"n_bytes": F.octet_length(body).cast("long"), "text_key": text_key(body)})
            .join(stripped, "text_key", "left").drop("text_key")
            .withColumns({"n_removed": F.coalesce("n_removed", none), "n_spans": F.coalesce("n_spans", none)}))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur again."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    left = remove_repeats(docs.withColumn("whole", F.sha2(F.coalesce("text", F.lit("")), 256)))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.coalesce(F.sha2("kept_bytes", 256), "whole").alias("kept_sha256"))
