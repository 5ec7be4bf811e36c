"""Web archives packaged as ZIP files, read by range.

A package holds WARC records, each its own gzip member, in a stored archive member
and an index of their ranges in another.  The reader parses the package's central
directory (ZIP64 too), finds both members and reads each record from its range;
nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.session import work_dir

PACKAGE = 32 << 20  # bytes after which a new package begins
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
END_OF_LINE = b"\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or without its payload a revisit of record ``refers_to``, as a gzip member."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        headers["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items()).encode()
    return gzip.compress(b"WARC/1.1\r\n" + head + END_OF_LINE + block + END_OF_LINE * 2, 1, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload of a record."""
    head, _, rest = gzip.decompress(member).partition(END_OF_LINE * 2)
    fields = lambda lines: {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
    warc = fields(head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(warc["content-length"])].partition(END_OF_LINE * 2)
    return warc, fields(http.decode().split("\r\n")[1:]), payload


class Package:
    """Members of a ZIP file, found through its central directory and read by range."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        tail_at = max(0, size - 65_557 - 76)
        tail = file.read_at(size - tail_at, tail_at)
        end = tail.rfind(b"PK\5\6")
        while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
            end = tail.rfind(b"PK\5\6", 0, end)  # the same bytes within a comment
        if end < 0:
            raise ValueError("no ZIP directory")
        count, length, at = struct.unpack("<HII", tail[end + 10:end + 20])
        if (count == 0xFFFF or 0xFFFFFFFF in (length, at)) and tail[end - 20:end - 16] == b"PK\6\7":
            wide = file.read_at(56, struct.unpack("<Q", tail[end - 12:end - 4])[0])
            count, length, at = struct.unpack("<QQQ", wide[32:56])
        directory, place = file.read_at(length, at), 0
        self.members: dict[str, tuple[int, int, int]] = {}
        for _ in range(count):
            fixed = directory[place:place + 46]
            if fixed[:4] != b"PK\1\2":
                raise ValueError("broken ZIP directory")
            method, = struct.unpack("<H", fixed[10:12])
            packed, plain, name, extra, comment = struct.unpack("<IIHHH", fixed[20:34])
            header, = struct.unpack("<I", fixed[42:46])
            name_end = place + 46 + name
            more, where = directory[name_end:name_end + extra], 0
            while where + 4 <= len(more):
                kind, wide = struct.unpack("<HH", more[where:where + 4])
                if kind == 1:  # 64-bit values, for those fields only that overflow
                    values = iter(struct.unpack(f"<{wide // 8}Q", more[where + 4:where + 4 + wide // 8 * 8]))
                    plain = next(values) if plain == 0xFFFFFFFF else plain
                    packed = next(values) if packed == 0xFFFFFFFF else packed
                    header = next(values) if header == 0xFFFFFFFF else header
                where += 4 + wide
            self.members[directory[place + 46:name_end].decode()] = method, header, packed
            place = name_end + extra + comment

    def read(self, name: str, start: int = 0, length: int | None = None) -> bytes:
        """``length`` bytes from ``start`` of a stored member."""
        method, header, size = self.members[name]
        if method:
            raise ValueError(f"{name} is compressed as a whole")
        names = struct.unpack("<HH", self.file.read_at(4, header + 26))
        return self.file.read_at(size - start if length is None else length, header + 30 + sum(names) + start)


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write rows (page, url, payload, refers_to) as packages into ``folder``; one row (path, records) per package.

    ``folder`` is shared.  Each try of a task takes names of its own, and only those of
    tries that succeed are returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(folder)
        rows = (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())
        row = next(rows, None)
        while row:
            path, index, at = f"{base}/{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row and at < PACKAGE:
                        data = record(row["page"] or "", row["url"], (row["payload"] or "").encode(), row["refers_to"])
                        archive.write(data)
                        index.append(json.dumps({"offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.record_batch([pa.array([path]), pa.array([len(index)])], ["path", "records"])

    return pages.select("page", "url", "payload", "refers_to").mapInArrow(run, "path string, records long")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """Records of the packages at ``path``: page, payload_bytes, payload_digest, record_type, refers_to.

    A response's payload is digested again and must agree with its header.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = FileSystem.from_uri(folder)
        page = lambda value: value[len("<urn:page:"):-1] or None if value else None
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with store.open_input_file(path) as file:
                package, rows = Package(file), []
                for line in package.read(INDEX).decode().splitlines():
                    place = json.loads(line)
                    warc, http, payload = parse_record(package.read(ARCHIVE, place["offset"], place["length"]))
                    checksum = warc["warc-payload-digest"].removeprefix("sha1:")
                    if warc["warc-type"] == "response" and digest(payload) != checksum:
                        raise ValueError(f"payload of {warc['warc-record-id']} in {path} has changed")
                    rows.append({"page": page(warc["warc-record-id"]), "payload_bytes": int(http["content-length"]),
                                 "payload_digest": checksum, "record_type": warc["warc-type"],
                                 "refers_to": page(warc.get("warc-refers-to"))})
                yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    return packages.select("path").mapInArrow(
        run, "page string, payload_bytes long, payload_digest string, record_type string, refers_to string")


RECORDS = pa.schema([("page", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.string())])


def archive_pages(pages: DataFrame, id_col: str = "page_id", url: str = "url", html: str = "html",
                  least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as web archives and read them back: ``id_col`` and the records' fields.

    Of equal payloads of ``least_bytes`` or more, the one with the largest id is stored;
    the others revisit it.  A null payload is empty; a row with a null id revisits
    nothing and is stored in full.
    """
    spark = pages.sparkSession
    folder = work_dir(spark, "web-archive")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("payload")).withColumn("sha1", F.sha1("payload"))
    keepers = rows.filter(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(F.max("id").alias("keep"))
    linked = rows.join(keepers, "sha1", "left").select(
        F.col("id").cast("string").alias("page"), "url", "payload",
        F.when(F.col("id") != F.col("keep"), F.col("keep").cast("string")).alias("refers_to"))
    # The manifest is written last and names only complete packages; writing it makes the folder.
    spark.createDataFrame([], "path string").write.parquet(f"{folder}/packages")
    write_packages(linked, f"{folder}/packages").write.parquet(f"{folder}/manifest")
    # The rows are few, the packages behind them are not; a stated number of partitions is never merged.
    packages = spark.read.parquet(f"{folder}/manifest").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    id_type = pages.schema[id_col].dataType
    return read_packages(packages, folder).select(
        F.col("page").cast(id_type).alias(id_col), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as its archive record."""
    return archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
