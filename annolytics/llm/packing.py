"""Packing documents into token sequences of one size.

Only the number of pieces of each length decides where pieces go, so the plan is
made from that histogram: at most ``size`` entries, whatever the corpus.  Large
lengths form groups of about equal cardinality and are rounded up within them; few
rounded sizes leave few configurations of a sequence, and the fullest are used as
often as their groups allow.  The actual lengths then take the rounded places, and
small pieces fill the room left by best fit.  The plan holds runs of equal
sequences; each piece finds its place by its number among those of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annolytics.llm.bpe import codec
from annolytics.llm.text import documents
from annolytics.session import work_dir

SIZE = 2048
GROUPS = 400  # groups of large lengths
LARGE = 4  # lengths over size / LARGE are large


def fullest(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """Indexes of rounded sizes whose sum comes closest to ``room`` from below, none more often than it is there."""
    best: dict[int, tuple[int, ...]] = {0: ()}
    for i, size in enumerate(sizes):
        for _ in range(min(counts[i], room // size)):
            new = {total + size: items + (i,) for total, items in best.items()
                   if total + size <= room and total + size not in best}
            if not new:
                break
            best |= new
    return list(best[max(best)])


def plan_sequences(histogram: dict[int, int], size: int = SIZE) -> list[tuple[int, int, int, int, int]]:
    """Places for ``histogram`` (length to number of pieces): runs (length, first, count, sequence, offset).

    Piece ``first + i`` of a length lies in sequence ``sequence + i`` at ``offset``.
    """
    runs, next_sequence = [], 0
    used: dict[int, int] = defaultdict(int)
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (sequence, count)

    def put(length: int, sequence: int, count: int, offset: int) -> None:
        runs.append((length, used[length], count, sequence, offset))
        used[length] += count

    # Groups of large lengths, each a stack of (length, count) with the largest on top.
    large = sorted((n, c) for n, c in histogram.items() if n > size // LARGE and c)
    share = max(1, -(-sum(c for _, c in large) // GROUPS))
    groups: list[list[list[int]]] = [[]]
    filled = 0
    for length, count in reversed(large):
        while count:
            take = min(count, share - filled)
            groups[-1].append([length, take])
            count, filled = count - take, filled + take
            if filled == share:
                groups.append([])
                filled = 0
    groups = [g for g in groups if g]
    sizes, counts = [g[0][0] for g in groups], [sum(c for _, c in g) for g in groups]
    while any(counts):
        top = next(i for i, c in enumerate(counts) if c)
        counts[top] -= 1
        pattern = [top, *fullest(sizes, counts, size - sizes[top])]
        counts[top] += 1
        times = min(counts[i] // pattern.count(i) for i in set(pattern))
        for i in set(pattern):
            counts[i] -= times * pattern.count(i)
        # The first of the actual lengths in each place, as long as all of them last.
        while times:
            took, count = [], times
            for i in pattern:
                took.append((i, groups[i][0][0]))
                count = min(count, groups[i][0][1] // sum(j == i for j in pattern) or 1)
            if count == 1:  # places of one group may need different lengths
                took = []
                for i in pattern:
                    took.append((i, groups[i][0][0]))
                    groups[i][0][1] -= 1
                    if not groups[i][0][1]:
                        groups[i].pop(0)
            else:
                for i in pattern:
                    groups[i][0][1] -= count
                for i in set(pattern):
                    if not groups[i][0][1]:
                        groups[i].pop(0)
            offset = 0
            for _, length in took:
                put(length, next_sequence, count, offset)
                offset += length
            open_runs[size - offset].append((next_sequence, count))
            next_sequence += count
            times -= count

    # Small pieces, largest first, go where they leave least room.
    for length, count in sorted(((n, c) for n, c in histogram.items() if n <= size // LARGE and c), reverse=True):
        rooms = sorted(r for r, found in open_runs.items() if r >= length and found)
        while count:
            if rooms:
                room = rooms[0]
                sequence, wide = open_runs[room].pop()
                if not open_runs[room]:
                    rooms.pop(0)
            else:
                room, sequence, wide = size, next_sequence, -(-count // (size // length))
                next_sequence += wide
            each = min(room // length, count)
            full = min(wide, count // each)
            for k in range(each):
                put(length, sequence, full, size - room + k * length)
            count -= full * each
            open_runs[room - each * length].append((sequence, full))
            if full < wide:
                open_runs[room].append((sequence + full, wide - full))
                if not rooms or rooms[0] != room:
                    rooms.insert(0, room)
    return runs


def pieces(docs: DataFrame, vocabulary: str, id_col: str, text: str, size: int = SIZE) -> DataFrame:
    """Each document's pieces: id, piece, start, length, ids_crc32, and its number among the task's of its length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task, numbers = codec(vocabulary), TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = coder.encode(text.as_py() or "") + bytes(4)
                total = len(ids) // 4
                start, stop = 0, total % size or size
                piece = 0
                while start < total:
                    length = stop - start
                    rows.append((doc, piece, start, length, zlib.crc32(ids[4 * start:4 * stop]), task, numbers[length]))
                    numbers[length] += 1
                    start, stop, piece = stop, stop + size, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [batch.schema.types[0], *TYPES])], NAMES)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(
        run, f"id {id_type}, piece int, start long, length long, ids_crc32 long, task int, number long")


NAMES = ["id", "piece", "start", "length", "ids_crc32", "task", "number"]
TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text", size: int = SIZE) -> DataFrame:
    """One row per piece: ``id_col``, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its tokens and a closing id 0, so a null or empty text has one
    token.  Longer ones than ``size`` are cut, the first piece taking what is over.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "pieces")
    pieces(docs, vocabulary, id_col, text, size).write.parquet(folder)
    rows = spark.read.parquet(folder)
    counts = rows.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = sorted(plan_sequences(histogram, size))
    lengths, firsts, _, sequences, offsets = np.array(runs or [(0,) * 5], np.int64).T
    keys = (lengths << 48) + firsts

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            run = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + number, side="right") - 1
            columns = [batch.column(c) for c in NAMES[:5]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequences[run] + number - firsts[run]), pa.array(offsets[run])],
                [id_col, *NAMES[1:5], "sequence_id", "offset"])

    id_type = docs.schema[id_col].dataType.simpleString()
    numbered = rows.join(starts, ["length", "task"]).withColumn("number", F.col("number") + F.col("before")).select(NAMES)
    return numbered.mapInArrow(
        place, f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))
