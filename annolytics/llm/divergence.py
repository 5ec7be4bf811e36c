"""How the word use of a language's sources differs from each other and from the whole language.

The texts are read twice.  The first pass counts in how many documents of its
language each term occurs, and frequent terms are kept.  They are dealt into shards of
a few thousand terms, and each shard gets a minimal perfect hash that stores its terms.
The second pass looks every word up in the broadcast hashes, compares it with the
stored term, and counts in dense slots, one array per source and shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annolytics.llm.arrays import BASE, BASE_INVERSE, LOWER, SALT, mix, powers, slices, utf8
from annolytics.llm.text import documents
from annolytics.session import work_dir

# Terms are runs of ASCII letters and of all characters beyond ASCII.
TERM = np.zeros(256, bool)
TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
SHARD = 1 << 13  # terms a shard is meant to hold
BROADCAST = 64 << 20  # bytes of hashes sent out at once; more are counted in further passes
DENSE = 32 << 20  # bytes of slots a task holds before it hands its counts on
SLICE = 2 << 20  # bytes of text counted at a time
BLOCK = 64  # sources compared with as many others at a time
LEVELS = 24


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms of the texts, and for each occurrence its term's index and its text's."""
    letters = TERM[data]
    first = letters.copy()
    first[1:] &= ~letters[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = letters[begins]
    at = np.flatnonzero(first)
    ends = np.append((np.cumsum(letters) - 1)[at], np.count_nonzero(letters)).astype(np.int64)
    found = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(LOWER[data[letters]])]).dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), np.searchsorted(offsets, at, side="right") - 1


def hashes(terms: pa.Array) -> np.ndarray:
    """A 64-bit hash of each term."""
    data, offsets = utf8(terms)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(SALT[data] * powers(BASE, len(data))[:len(data)], out=sums[1:])
    starts, ends = offsets[:-1], offsets[1:]
    shift = np.append(powers(BASE_INVERSE, len(data)), np.uint64(0))[starts]
    return mix((sums[ends] - sums[starts]) * shift + (ends - starts).astype(np.uint64))


def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * BASE % 2 ** 64)) % np.uint64(size)).astype(np.int64)


def build_hash(terms: pa.Array) -> tuple[list[int], bytes, pa.Array]:
    """Minimal perfect hash of distinct ``terms``: level sizes, occupied places, terms by slot.

    On each level the terms that meet no other take their place; the others go to the
    next one.  A slot is the number of occupied places before.  Terms that no level
    separates, as their hashes are equal, come last.
    """
    keys, left = hashes(terms), np.arange(len(terms))
    sizes, bits, order = [], [], []
    for level in range(LEVELS):
        if not len(left):
            break
        size = 2 * len(left)
        at = place(keys[left], level, size)
        alone = np.bincount(at, minlength=size) == 1
        takes = alone[at]
        order.append(left[takes][np.argsort(at[takes])])
        sizes.append(size)
        bits.append(alone)
        left = left[~takes]
    slots = np.concatenate([*order, left]).astype(np.int64)
    return sizes, np.packbits(np.concatenate([*bits, np.zeros(0, bool)])).tobytes(), terms.take(pa.array(slots))


class TermHash:
    """A shard's hash, ready to look terms up."""

    def __init__(self, sizes: list[int], bits: bytes, terms: pa.Array):
        self.sizes, self.terms = sizes, terms
        self.bits = np.unpackbits(np.frombuffer(bits, np.uint8), count=sum(sizes)).astype(bool)
        self.slots = np.cumsum(self.bits) - 1
        placed = int(np.count_nonzero(self.bits))
        self.rest = {term: placed + i for i, term in enumerate(terms[placed:].to_pylist())}

    def find(self, terms: pa.Array, keys: np.ndarray) -> np.ndarray:
        """Slots of ``terms``, -1 for those that the shard does not hold."""
        slots, open_, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + place(keys[open_], level, size)
            hit = self.bits[at]
            slots[open_[hit]] = self.slots[at[hit]]
            open_, base = open_[~hit], base + size
        held = np.flatnonzero(slots >= 0)
        same = pc.equal(self.terms.take(pa.array(slots[held])), terms.take(pa.array(held))).to_numpy(zero_copy_only=False)
        slots[held[~same]] = -1
        if self.rest:
            for i in np.flatnonzero(slots < 0).tolist():
                slots[i] = self.rest.get(terms[i].as_py(), -1)
        return slots


def part_of(keys: np.ndarray, parts: np.ndarray | int) -> np.ndarray:
    return ((keys >> np.uint64(33)) % np.asarray(parts).astype(np.uint64)).astype(np.int64)


def frequent_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """Terms (lang, term) in at least ``least_documents`` documents of their language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, 2, SLICE)):
            terms, term, doc = terms_of(*utf8(part.column(2)))
            langs = part.column(0).dictionary_encode()
            seen = np.unique(doc * len(terms) + term)
            pairs, count = np.unique(langs.indices.to_numpy()[seen // max(len(terms), 1)].astype(np.int64) * len(terms)
                                     + seen % max(len(terms), 1), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(pairs // max(len(terms), 1))), terms.take(pa.array(pairs % max(len(terms), 1))),
                 pa.array(count)], ["lang", "term", "documents"])

    return (docs.mapInArrow(run, "lang string, term binary, documents long")
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= least_documents)
            .select("lang", "term"))


def term_shards(kept: DataFrame) -> DataFrame:
    """``kept`` as one row per shard: lang, parts (shards of the language), part, sizes, bits, terms by slot."""
    parts = kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD).alias("parts"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = part_of(hashes(batch.column("term")), batch.column("parts").to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("lang", "term", "parts")), pa.array(part)],
                                             ["lang", "term", "parts", "part"])

    def build(table: pa.Table) -> pa.Table:
        sizes, bits, terms = build_hash(table["term"].combine_chunks().cast(pa.large_binary()))
        row = {"lang": table["lang"][0].as_py(), "parts": table["parts"][0].as_py(), "part": table["part"][0].as_py(),
               "sizes": sizes, "bits": bits, "terms": terms.to_pylist()}
        return pa.Table.from_pylist([row], SHARDS)

    dealt = kept.join(parts, "lang").select("lang", "term", "parts").mapInArrow(deal, "lang string, term binary, parts long, part long")
    return dealt.groupBy("lang", "part").applyInArrow(
        build, "lang string, parts long, part long, sizes array<long>, bits binary, terms array<binary>")


SHARDS = pa.schema([("lang", pa.string()), ("parts", pa.int64()), ("part", pa.int64()), ("sizes", pa.list_(pa.int64())),
                    ("bits", pa.binary()), ("terms", pa.list_(pa.binary()))])
COUNTED = ["lang", "source", "part", "slot", "n"]


def recount(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Occurrences of the terms of ``shards`` per source: lang, source, part, slot, n; partial sums."""
    sent = docs.sparkSession.sparkContext.broadcast(shards.toArrow())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[int, dict[int, TermHash]]] = {}
        for row in (row for batch in sent.value.to_batches() for row in zip(*(batch.column(c) for c in SHARDS.names))):
            lang, parts, part, sizes, bits = (value.as_py() for value in row[:5])
            found.setdefault(lang, (parts, {}))[1][part] = TermHash(sizes, bits, row[5].values.cast(pa.large_binary()))
        dense: dict[tuple[str, str, int], np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source, part), slots in dense.items():
                used = np.flatnonzero(slots)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]).take(pa.array(np.zeros(len(used), int))), pa.array([source]).take(pa.array(np.zeros(len(used), int))),
                     pa.array(np.full(len(used), part)), pa.array(used), pa.array(slots[used].astype(np.int64))], COUNTED)
            dense.clear()

        size = seen = 0
        for text in (part for batch in batches for part in slices(batch, 2, SLICE)):
            terms, term, doc = terms_of(*utf8(text.column(2)))
            if not len(terms):
                continue
            keys = hashes(terms)
            # Documents of one source together.
            groups = pa.StructArray.from_arrays([text.column(0), text.column(1)], ["lang", "source"]).to_pylist()
            number = {pair: i for i, pair in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in groups))}
            group = np.array([number[g["lang"], g["source"]] for g in groups])
            uses, n = np.unique(group[doc] * len(terms) + term, return_counts=True)
            bounds = np.searchsorted(uses, np.arange(len(number) + 1) * len(terms))
            by_lang: dict[str, list[tuple[str, int, int]]] = {}
            for (lang, source), i in number.items():
                by_lang.setdefault(lang, []).append((source, bounds[i], bounds[i + 1]))
            for lang, sources in by_lang.items():
                if lang not in found:
                    continue
                parts, ready = found[lang]
                used = np.unique(np.concatenate([uses[a:b] % len(terms) for _, a, b in sources]))
                part, slot = np.full(len(terms), -1), np.full(len(terms), -1)
                part[used] = part_of(keys[used], parts)
                for p in np.unique(part[used]).tolist():
                    if p in ready:
                        here = np.flatnonzero(part == p)
                        slot[here] = ready[p].find(terms.take(pa.array(here)), keys[here])
                for source, a, b in sources:
                    term_here, times = uses[a:b] % len(terms), n[a:b]
                    kept = slot[term_here] >= 0
                    term_here, times = term_here[kept], times[kept]
                    order = np.argsort(part[term_here], kind="stable")
                    term_here, times = term_here[order], times[order]
                    present, starts = np.unique(part[term_here], return_index=True)
                    for p, low, high in zip(present.tolist(), starts, [*starts[1:], len(term_here)]):
                        if (lang, source, p) not in dense:
                            dense[lang, source, p] = np.zeros(len(ready[p].terms), np.uint32)
                            size += dense[lang, source, p].nbytes
                        dense[lang, source, p][slot[term_here[low:high]]] += times[low:high].astype(np.uint32)
            seen += len(term)
            if size > DENSE or seen > 1 << 31:
                yield from counted()
                size = seen = 0
        yield from counted()

    return docs.mapInArrow(run, "lang string, source string, part long, slot long, n long")


def share(count: Column, total: Column, terms: Column) -> Column:
    """Billionths of a term among all, smoothed by two occurrences for each of ``terms``; exact."""
    wide = lambda c: c.cast("decimal(27,0)")
    return F.call_function("div", F.lit(1_000_000_000) * wide(count + 2), wide(F.greatest(total + 2 * terms, F.lit(1)))) + 1


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_pairs(groups: DataFrame, shards: DataFrame, counts: DataFrame) -> DataFrame:
    """Summed gaps of all two sources of a language: lang, source, item, value, both ways.

    ``groups``: lang, source, total, terms; ``counts``: lang, source, part, slot, p.
    Sources are compared in blocks, shard by shard.
    """
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("lang")) / BLOCK)
    rows = (groups.withColumns({"number": number, "blocks": blocks, "least": share(F.lit(0), F.col("total"), F.col("terms"))})
            .withColumn("block", F.floor(F.col("number") / BLOCK))
            .join(shards.select("lang", "part", F.size("terms").alias("slots")), "lang", "left"))
    used = counts.groupBy("lang", "source", "part").agg(F.collect_list("slot").alias("at"), F.collect_list("p").alias("p"))
    rows = rows.join(used, ["lang", "source", "part"], "left").withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "lang", "source", "part", "number", "block", "slots", "least", "at", "p",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["number"])
        p = np.zeros((len(rows), rows[0]["slots"] or 0), np.int64)
        for i, row in enumerate(rows):
            p[i] = row["least"] or 0
            if row["at"]:
                p[i, row["at"]] = row["p"]
        block, out = np.array([row["block"] for row in rows]), []
        for i, row in enumerate(rows):
            if row["block"] == row["low"]:
                others = i + 1 + np.flatnonzero(block[i + 1:] == row["high"])
                value = ((p[others] - p[i]) ** 2 // np.maximum(p[others] + p[i], 1)).sum(axis=1)
                out += [(row["lang"], row["source"], rows[j]["source"], v) for j, v in zip(others.tolist(), value.tolist())]
        return pa.Table.from_pylist([dict(zip(PAIRS.names, pair)) for pair in out], PAIRS)

    sums = rows.groupBy("lang", "part", "low", "high").applyInArrow(compare, "lang string, source string, item string, value long")
    one_way = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return one_way.select("lang", "value", F.explode(F.array(
        F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair")).select(
        "lang", "pair.source", "pair.item", "value")


PAIRS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_documents: int = 10,
                  top: int = 10) -> DataFrame:
    """Rows (lang, source, part, item, value, rank): how far each source's word use is from others.

    Part ``pair`` holds every other source of the language, part ``term`` the ``top``
    terms that the source uses more than its language does.  A term counts if at least
    ``least_documents`` documents of the language hold it.  Values are in billionths and
    exact: the squared difference of two smoothed shares over their sum.  Null texts,
    languages and sources are empty; without counted terms all pairs are 0 apart.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "divergence")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    shards = stored(term_shards(frequent_terms(docs, least_documents)), "shards")
    # One row per shard: which go out together.
    size = F.octet_length("bits") + F.aggregate("terms", F.lit(0), lambda n, t: n + F.octet_length(t) + 40)
    passes, room = [[]], BROADCAST
    for row in shards.select("lang", "part", size.alias("size")).toLocalIterator():
        if row["size"] > room and passes[-1]:
            passes.append([])
            room = BROADCAST
        passes[-1].append((row["lang"], row["part"]))
        room -= row["size"]
    parts = [recount(docs, shards.join(F.broadcast(spark.createDataFrame(keys, "lang string, part long")), ["lang", "part"]))
             for keys in passes]
    counts = stored(reduce(DataFrame.unionByName, parts).groupBy("lang", "source", "part", "slot").agg(F.sum("n").alias("n")), "counts")

    kept = shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
              .fillna(0, ["total", "terms"]))
    whole = totals.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))

    words = (shards.select("lang", "part", F.posexplode("terms").alias("slot", "term"))
             .join(counts.groupBy("lang", "part", "slot").agg(F.sum("n").alias("lang_n")), ["lang", "part", "slot"])
             .join(whole, "lang").join(kept, "lang")
             .select("lang", "part", "slot", F.col("term").cast("string").alias("item"),
                     share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    typical = (shares.join(words, ["lang", "part", "slot"]).filter("p > q")
               .select("lang", "source", F.lit("term").alias("part"), "item", gap(F.col("p"), F.col("q")).alias("value"))
               .withColumn("rank", ranked).filter(F.col("rank") <= top))
    pairs = source_pairs(groups, shards, shares).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", ranked)
    return pairs.unionByName(typical)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their use of words."""
    return audit_sources(documents(spark, data_dir))
