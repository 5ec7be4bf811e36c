"""Near-duplicate detection by MinHash with tensored banding.

A text's set holds its distinct shingles of five words.  Two small collections of
short minhash groups are computed per set, and every pair of a group of the first
and a group of the second is a table key: 144 keys of four minhashes from 48
minhashes instead of 576.  Sets that share a key are candidates.  The candidates'
components are split into blocks of bounded size; tasks compare full sets within
blocks and pairs of blocks, and give back only links that join groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.llm.arrays import mix, shingle_sets, slices, utf8
from annolytics.llm.exact import located
from annolytics.llm.graph import connected_components
from annolytics.llm.text import documents
from annolytics.session import work_dir

GROUPS = 12  # minhash groups in each of the two collections
ROWS = 2  # minhashes in a group
PERCENT = 75  # least similarity of a link
BLOCK = 1_000_000  # shingles compared in one block


def set_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each set, 0 for an empty one."""
    sizes = np.array([len(s) for s in sets], np.int64)
    full, node = np.flatnonzero(sizes), np.zeros(len(sets), np.uint64)
    if len(full):
        every = mix(np.concatenate([sets[i] for i in full]) ^ np.uint64(0x5851F42D4C957F2D))
        starts = np.cumsum(sizes[full]) - sizes[full]
        node[full] = mix(np.add.reduceat(every, starts) + sizes[full].astype(np.uint64))
    return node.view(np.int64)


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, place) to (id, place, n_shingles, node, halves): the set's size, its hash and 2 x GROUPS minhash groups."""
    factors = np.random.default_rng(11).integers(0, 2**31, 2 * GROUPS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    for batch in (part for whole in batches for part in slices(whole, 1)):
        sets = shingle_sets(*utf8(batch.column(1)))
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        halves = np.zeros((len(sets), 2 * GROUPS), np.uint64)
        if len(full):
            every = np.concatenate([sets[i] for i in full])
            starts = np.cumsum(sizes[full]) - sizes[full]
            short = (every >> np.uint64(32)).astype(np.uint32)
            least = [np.minimum.reduceat(short * f, starts).astype(np.uint64) for f in factors]
            for g in range(2 * GROUPS):
                key = np.zeros(len(full), np.uint64)
                for m in least[g * ROWS:(g + 1) * ROWS]:
                    key = mix(key + m + np.uint64(1))
                halves[full, g] = key
        flat = pa.array(halves.view(np.int64).ravel())
        yield pa.record_batch([
            batch.column(0), batch.column(2), pa.array(sizes), pa.array(set_hashes(sets)),
            pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * 2 * GROUPS), flat)],
            ["id", "place", "n_shingles", "node", "halves"])


def links(table: pa.Table) -> pa.Table:
    """Links (a, b) between the texts of ``table`` (node, text), enough to join all that are alike.

    A text's set is intersected with those of all earlier texts through an inverted
    index; 100 * intersection >= PERCENT * union is a link.
    """
    sets, nodes = [], []
    for batch in (part for whole in table.select(["node", "text"]).to_batches() for part in slices(whole, 1)):
        sets += shingle_sets(*utf8(batch.column(1)))
        nodes += batch.column(0).to_pylist()
    # Texts were looked up by id; where an id occurs again, others came along.
    right = np.flatnonzero(set_hashes(sets) == np.array(nodes, np.int64)).tolist()
    first = sorted({nodes[i]: i for i in reversed(right)}.values())
    sets, nodes = [sets[i] for i in first], [nodes[i] for i in first]
    sizes = np.array([len(s) for s in sets], np.int64)
    every = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(every, kind="stable")
    begins = np.flatnonzero(np.concatenate([[True], every[order][1:] != every[order][:-1]])) if len(every) else order
    run = np.zeros(len(every), np.int64)
    run[order] = np.repeat(begins, np.diff(np.append(begins, len(every))))
    place = np.zeros(len(every), np.int64)
    place[order] = np.arange(len(every))
    posting, before = owner[order], place - run  # earlier texts with the same shingle
    group, pairs, at = np.arange(len(sets)), [], 0
    for x, size in enumerate(sizes.tolist()):
        count, start = before[at:at + size], run[at:at + size]
        at += size
        if not count.any():
            continue
        ends = np.cumsum(count)
        shared = np.bincount(posting[np.arange(ends[-1]) + np.repeat(start - ends + count, count)], minlength=x)
        alike = np.flatnonzero(100 * shared >= PERCENT * (size + sizes[:len(shared)] - shared))
        found, one = np.unique(group[alike], return_index=True)
        pairs += [(nodes[x], nodes[y]) for y in alike[one].tolist()]
        if len(found):
            group[x] = found[0]
            if len(found) > 1:
                group[np.isin(group, found)] = found[0]
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})


def mark_near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_shingles, component_id, kept.

    component_id is the smallest id that can be reached over links of at least 75 %
    similarity; a document is kept if that is its own.  Texts without words (null
    ones too) have no shingle and no link.  Equal sets count as one node with the
    smallest of their ids.  A null id reaches others but is no component's name; its
    text is found by its place in the table.
    """
    spark = docs.sparkSession
    texts = located(docs).select(F.col(id_col).alias("id"), F.col(text).alias("text"),
                                 F.when(F.col(id_col).isNull(), F.col("__place")).alias("place"))
    folder = work_dir(spark, "near")
    id_type, place_type = (texts.schema[name].dataType.simpleString() for name in ("id", "place"))
    (texts.mapInArrow(signatures, f"id {id_type}, place {place_type}, n_shingles long, node long, halves array<long>")
     .write.parquet(f"{folder}/signatures"))
    rows = spark.read.parquet(f"{folder}/signatures")
    classes = rows.filter("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.min("place").alias("place"), F.first("n_shingles").alias("n_shingles"),
        F.first("halves").alias("halves"))
    at = F.struct("id", F.when(F.col("id").isNull(), F.col("place")).alias("place")).alias("at")

    # Table keys: each group of the first collection with each of the second.
    keys = classes.select("node", "halves", F.explode(F.sequence(F.lit(0), F.lit(GROUPS * GROUPS - 1))).alias("k")).select(
        "node", F.xxhash64("k", F.get("halves", F.floor(F.col("k") / GROUPS).cast("int")),
                           F.get("halves", F.col("k") % GROUPS + GROUPS)).alias("key"))
    # Minima combine before they are dealt out, so a key that many texts share is no single task's work.
    shared = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).filter("b != last")
    groups = connected_components(keys.join(shared, "key").select(F.col("node").alias("a"), "b").filter("a != b"))
    groups.write.parquet(f"{folder}/candidates")

    # Large groups are cut into blocks that meet in pairs; small ones share a block.
    members = spark.read.parquet(f"{folder}/candidates").join(classes.select("node", at, "n_shingles"), "node")
    weights = members.groupBy("root").agg(F.sum("n_shingles").alias("weight"))
    total = weights.filter(F.col("weight") <= BLOCK).agg(F.sum("weight")).first()[0] or 0
    blocks = F.ceil(F.col("weight") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    placed = members.join(weights, "root").select(
        "node", "at", F.when(blocks == 1, F.pmod(F.xxhash64("root"), F.lit(total // BLOCK + 1))).otherwise(F.col("root")).alias("bin"),
        (blocks > 1).alias("large"), own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        "node", "at", "bin", "large", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    found = (texts.filter(F.col("text").isNotNull()).select("text", at).join(placed, "at")
             .groupBy("bin", "large", "low", "high").applyInArrow(links, "a long, b long"))
    found.write.parquet(f"{folder}/links")
    components = connected_components(spark.read.parquet(f"{folder}/links"))
    named = classes.select("node", "id").join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("id").alias("component_id"))
    found = named.join(names, "root").select("node", "component_id")
    own = rows.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    return own.join(found, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each component of near copies, the one with the smallest id.

    Rows are told apart by their place in the table, so repeated and null ids do no harm.
    """
    rows = located(docs)
    rows = rows.withColumn("__row", F.struct(F.col(id_col).alias("id"), F.col("__place").alias("place")))
    kept = mark_near_copies(rows, "__row", text).filter("kept").select("__row")
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of near copies."""
    return mark_near_copies(documents(spark, data_dir))
