"""Token ids in compressed binary files that are read in parallel.

A range asymmetric numeral system codes the ids by one table of frequencies for the
whole corpus.  A file is a row of independent blocks.  In a block, ``LANES`` coders take
turns, an id each, and share one stream of 32-bit words, so that numpy codes a row of
ids at a time.  Every ``ROWS`` rows a checkpoint keeps the coders' states and the place
in the stream: decoding starts at any of them, and must arrive at the states of the
next one.

File: for each segment (the rows between two checkpoints) its words, the states at its
start, and a directory of the documents that begin in it; then an index of segments,
its length and a mark.  Words and states are little-endian; directory and index are
Arrow streams.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.llm.bpe import codec
from annolytics.llm.text import documents
from annolytics.session import work_dir

LANES = 512
ROWS = 512  # rows of ids between two checkpoints
SEGMENTS = 4  # segments in a block
FILE = 256 << 20  # ids after which a new file begins
SCALE = 20  # frequencies sum to 2 ** SCALE
LOW = 1 << 31  # a coder's state stays in [LOW, LOW << 32)
MARK = b"rANS-ids"
INDEX = pa.schema([("first", pa.int64()), ("ids", pa.int64()), ("at", pa.int64()), ("words", pa.int64()),
                   ("directory", pa.int64()), ("crc32", pa.int64())])


def frequency_table(counts: dict[int, int], size: int) -> np.ndarray:
    """Frequencies of ids below ``size``, in proportion to ``counts``, at least 1 each, 2 ** SCALE in all."""
    n = np.zeros(size, object)
    n[list(counts)] = list(counts.values())
    table = np.array(1 + n * ((1 << SCALE) - size) // max(n.sum(), 1), np.uint64)
    table[np.argmax(table)] += np.uint64((1 << SCALE) - int(table.sum()))
    return table


class Coder:
    """Encodes and decodes blocks of ids by a table of frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.below = np.cumsum(self.frequency) - self.frequency
        self.id = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    def encode(self, ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """States at the start and words of each segment of a block."""
        state, rows, segments = np.full(LANES, LOW, np.uint64), -(-len(ids) // LANES), []
        frequency, below = self.frequency[ids], self.below[ids]
        full = frequency << np.uint64(63 - SCALE)
        words: list[np.ndarray] = []
        # Last in, first out: the decoder meets the rows in their order.
        for row in reversed(range(rows)):
            here = slice(row * LANES, (row + 1) * LANES)
            f = frequency[here]
            x = state[:len(f)]
            over = x >= full[here]
            words.append(x[over].astype("<u4"))
            x = np.where(over, x >> np.uint64(32), x)
            turns = x // f
            state[:len(f)] = (turns << np.uint64(SCALE)) + x - turns * f + below[here]
            if row % ROWS == 0:
                segments.append((state.astype("<u8"), np.concatenate(words[::-1])))
                words = []
        return segments[::-1]

    def decode(self, state: np.ndarray, words: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``count`` ids of a segment, and the states after them."""
        state, out, at = state.astype(np.uint64), np.empty(count, np.uint32), 0
        words = words.astype(np.uint64)
        for start in range(0, count, LANES):
            x = state[:count - start]
            slot = x & np.uint64((1 << SCALE) - 1)
            ids = self.id[slot]
            out[start:start + LANES] = ids
            x = self.frequency[ids] * (x >> np.uint64(SCALE)) + slot - self.below[ids]
            under = np.flatnonzero(x < LOW)
            x[under] = (x[under] << np.uint64(32)) | words[at:at + len(under)]
            at += len(under)
            state[:len(x)] = x
        return out, state


def ipc(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Writer:
    """Writes documents' ids into one file."""

    def __init__(self, file: pa.NativeFile, coder: Coder, id_type: pa.DataType):
        self.file, self.coder = file, coder
        self.directory = pa.schema([("id", id_type), ("first", pa.int64()), ("ids", pa.int64())])
        self.open: list[np.ndarray] = []
        self.documents: list[tuple[object, int, int]] = []
        self.ids = self.coded = 0
        self.index: list[dict[str, int]] = []

    def add(self, document: object, ids: np.ndarray) -> None:
        self.documents.append((document, self.ids, len(ids)))
        self.open.append(ids)
        self.ids += len(ids)
        if self.ids - self.coded >= LANES * ROWS * SEGMENTS:
            self.flush(False)

    def flush(self, last: bool) -> None:
        """Write all full blocks, and with ``last`` the rest as well."""
        ids, size = np.concatenate([*self.open, np.zeros(0, np.uint16)]), LANES * ROWS * SEGMENTS
        done = 0
        while len(ids) - done >= size or last and done < len(ids):
            for states, words in self.coder.encode(ids[done:done + size]):
                count = min(LANES * ROWS, len(ids) - done)
                stop = self.coded + count
                here = next((i for i, d in enumerate(self.documents) if d[1] >= stop), len(self.documents))
                columns = list(zip(*self.documents[:here])) or [(), (), ()]
                self.documents = self.documents[here:]
                names = ipc(pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, self.directory.types)], schema=self.directory))
                body = states.tobytes() + words.tobytes()
                self.index.append({"first": self.coded, "ids": count, "at": self.file.tell(), "words": len(words),
                                   "directory": len(names), "crc32": zlib.crc32(body + names)})
                self.file.write(body + names)
                self.coded, done = stop, done + count
        self.open = [ids[done:]]

    def close(self) -> None:
        self.flush(True)
        index = ipc(pa.RecordBatch.from_pylist(self.index, INDEX))
        self.file.write(index + struct.pack("<Q", len(index)) + MARK)


class Reader:
    """Reads any documents of a file by range."""

    def __init__(self, file: pa.NativeFile, coder: Coder):
        self.file, self.coder, size = file, coder, file.size()
        end = file.read_at(16, size - 16)
        if end[8:] != MARK:
            raise ValueError("not a finished file of coded ids")
        length, = struct.unpack("<Q", end[:8])
        self.index = pa.ipc.open_stream(file.read_at(length, size - 16 - length)).read_all().to_pylist()
        self.segment, self.id_type = -1, pa.null()

    def load(self, segment: int) -> None:
        """Read a segment and check it."""
        entry = self.index[segment]
        body = self.file.read_at(8 * LANES + 4 * entry["words"] + entry["directory"], entry["at"])
        if zlib.crc32(body) != entry["crc32"]:
            raise ValueError(f"segment {segment} has changed")
        self.segment, self.states = segment, np.frombuffer(body, "<u8", LANES)
        self.words = np.frombuffer(body, "<u4", entry["words"], 8 * LANES)
        self.directory = body[8 * LANES + 4 * entry["words"]:]

    def ids(self, segment: int, count: int | None = None) -> np.ndarray:
        """The first ``count`` ids of a segment, by default all; these must end at the next checkpoint."""
        if self.segment != segment:
            self.load(segment)
        whole = self.index[segment]["ids"]
        ids, states = self.coder.decode(self.states, self.words, whole if count is None else count)
        if len(ids) == whole:
            # The coders of a block started from LOW.
            last = segment + 1 == len(self.index) or (segment + 1) % SEGMENTS == 0
            after = np.full(LANES, LOW, np.uint64) if last else np.frombuffer(
                self.file.read_at(8 * LANES, self.index[segment + 1]["at"]), "<u8")
            if not np.array_equal(states, after):
                raise ValueError(f"segment {segment} does not lead to the next checkpoint")
        return ids

    def documents(self, segment: int) -> Iterator[tuple[object, int, Iterator[np.ndarray]]]:
        """The documents that begin in a segment: id, place of its first id in the file, and its ids in parts."""
        self.load(segment)
        directory = pa.ipc.open_stream(self.directory).read_all()
        rows, self.id_type = directory.to_pylist(), directory.schema.field("id").type
        if not rows:
            return
        start, own = self.index[segment]["first"], self.ids(segment)

        def parts(first: int, left: int) -> Iterator[np.ndarray]:
            here = own[first - start:first - start + left]
            yield here
            left, after = left - len(here), segment
            while left:
                after += 1
                here = self.ids(after, min(left, self.index[after]["ids"]))
                yield here
                left -= len(here)

        for row in rows:
            yield row["id"], row["first"], parts(row["first"], row["ids"])


def encoded(docs: DataFrame, vocabulary: str, id_col: str, text: str, width: str) -> DataFrame:
    """Each document's ids with the closing 0 as integers of ``width``: id, row (a number of its own), ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, row = codec(vocabulary), TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, len(batch), 200)):
                ids = [np.frombuffer(coder.encode(t or "") + bytes(4), "<u4").astype(width).tobytes() for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(range(row, row + len(ids))), pa.array(ids, pa.binary())],
                                                 ["id", "row", "ids"])
                row += len(ids)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(run, f"id {id_type}, row long, ids binary")


def id_counts(rows: DataFrame, width: str) -> dict[int, int]:
    """Occurrences of each id; at most one entry for each token of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), width), minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])

    return dict(map(tuple, rows.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n")).collect()))


def write_ids(rows: DataFrame, folder: str, frequencies: np.ndarray, width: str) -> DataFrame:
    """Write sorted ``rows`` (id, ids of ``width``) into files in ``folder``; one row per segment: path, task, file, ids, segment.

    Each try of a task takes names of its own, and only those of tries that succeed are returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(folder)
        task, coder, number = TaskContext.get().partitionId(), Coder(frequencies), 0
        rows = ((row, batch.schema.field(0).type) for batch in batches for row in zip(batch.column(0), batch.column(1)))
        row = next(rows, None)
        while row:
            path = f"{base}/{uuid.uuid4().hex}.ids"
            with store.open_output_stream(path) as file:
                out = Writer(file, coder, row[1])
                while row and out.ids < FILE:
                    out.add(row[0][0].as_py(), np.frombuffer(row[0][1].as_buffer(), width))
                    row = next(rows, None)
                out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "task": task, "file": number, "ids": s["ids"], "segment": i}
                                              for i, s in enumerate(out.index)], SEGMENT_ROWS)
            number += 1

    return rows.select("id", "ids").mapInArrow(run, "path string, task long, file long, ids long, segment long")


SEGMENT_ROWS = pa.schema([("path", pa.string()), ("task", pa.int64()), ("file", pa.int64()), ("ids", pa.int64()), ("segment", pa.int64())])


def read_ids(segments: DataFrame, folder: str, frequencies: np.ndarray, id_col: str, id_type: str) -> DataFrame:
    """Documents of ``segments`` (path, segment, before): ``id_col``, start, n_tokens, ids_crc32."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = FileSystem.from_uri(folder)
        coder, path, file, reader = Coder(frequencies), None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["path"] != path:
                    if file:
                        file.close()
                    path, file = row["path"], store.open_input_file(row["path"])
                    reader = Reader(file, coder)
                found = []
                for document, first, parts in reader.documents(row["segment"]):
                    count = crc = 0
                    for ids in parts:
                        count, crc = count + len(ids), zlib.crc32(ids.astype("<u4"), crc)
                    found.append((document, row["before"] + first, count, crc))
                if found:
                    kinds = [reader.id_type, pa.int64(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)],
                                                     [id_col, "start", "n_tokens", "ids_crc32"])
        if file:
            file.close()

    return segments.select("path", "segment", "before").mapInArrow(
        run, f"`{id_col}` {id_type}, start long, n_tokens long, ids_crc32 long")


def code_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token ids of ``docs`` as coded files, in order of ``id_col``, and read them back.

    One row per document: ``id_col``, start (ids of all documents before it), n_tokens
    (with the closing id 0), ids_crc32.  A null or empty text has the closing id only.
    Null ids come first; rows with equal ids follow each other in the order they were read.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "coded-ids")
    size = max(codec(vocabulary).tokens) + 1
    width = "<u2" if size <= 1 << 16 else "<u4"
    encoded(docs, vocabulary, id_col, text, width).write.parquet(f"{folder}/ids")
    rows = spark.read.parquet(f"{folder}/ids")
    frequencies = frequency_table(id_counts(rows, width), size)
    spark.createDataFrame([], "path string").write.parquet(f"{folder}/files")
    write_ids(rows.repartitionByRange("id", "row").sortWithinPartitions("id", "row"), f"{folder}/files",
              frequencies, width).write.parquet(f"{folder}/segments")
    segments = spark.read.parquet(f"{folder}/segments")
    # One row per file.
    files = sorted(map(tuple, segments.groupBy("task", "file").agg(F.sum("ids")).collect()))
    before = [(task, file, total) for (task, file, _), total in zip(files, accumulate((f[2] for f in files), initial=0))]
    placed = segments.join(F.broadcast(spark.createDataFrame(before, "task long, file long, before long")), ["task", "file"])
    # The rows are few, the work behind them is not; a stated number of partitions is never merged.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), segments.count() // 64)
    return read_ids(placed.repartition(parts, "path", F.floor(F.col("segment") / SEGMENTS)).sortWithinPartitions("path", "segment"),
                    f"{folder}/files", frequencies, id_col, docs.schema[id_col].dataType.simpleString())


def coded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents, as their coded files hold them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return code_documents(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))
