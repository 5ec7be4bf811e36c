"""Majority votes maintained while annotation rows arrive as a stream.

The stream keeps one state entry per distinct post text holding three counts
(YES-like, NO-like and all rows).  Every micro-batch writes only the posts whose
counts changed (update mode) to its own epoch folder, so a batch costs what it
touched, not the size of the whole table.  The current table is each post's
counts from the newest finished epoch that holds it.  The checkpoint records
which files were consumed and the state, so a stopped query restarts where it
left off; a replayed epoch overwrites its own folder, so nothing is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annolytics.session import work_dir
from annolytics.sources.annotations import EXPORT_TYPES

TRAIN_COLUMNS = ["row_id", "id_exist", "tweet", "lang", "annotator_id", "gender", "age", "ethnicity", "education",
                 "country", "label_task1_1", "labelled_at"]
TRAIN_SCHEMA = T.StructType([T.StructField(c, EXPORT_TYPES[c]) for c in TRAIN_COLUMNS])


def running_counts(stream: DataFrame, text: str = "tweet", label: str = "label_task1_1") -> DataFrame:
    """Streaming per-text counts; ties are resolved when the table is read, not in the state."""
    lab = F.lower(F.col(label))
    return stream.groupBy(F.col(text).alias("text")).agg(
        F.count_if(lab == "yes").alias("count_yes"),
        F.count_if(lab == "no").alias("count_no"),
        F.count(F.lit(1)).alias("annotator_count"),
    )


def finish_votes(counts: DataFrame) -> DataFrame:
    """Drop ties and add the final label and agreement ratio to a complete count table."""
    kept = counts.filter(F.col("count_yes") != F.col("count_no"))
    return kept.select(
        "text", "count_yes", "count_no", "annotator_count",
        F.when(F.col("count_yes") > F.col("count_no"), "yes").otherwise("no").alias("final_label"),
        (F.greatest("count_yes", "count_no") / F.col("annotator_count")).alias("agreement_ratio"),
    )


def start_vote_stream(spark: SparkSession, source: str, checkpoint: str, sink: str, max_files_per_trigger: int = 1,
                      file_name: str | None = None):
    """Start the streaming vote over the Parquet files of folder ``source``; returns the running query.

    ``file_name`` restricts the folder to files with that name (a glob).

    Each micro-batch writes the changed rows of the count table to ``sink/epoch=<id>``.
    """
    reader = spark.readStream.schema(TRAIN_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_name is not None:
        reader = reader.option("pathGlobFilter", file_name)
    stream = reader.parquet(source)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id:012d}")

    return (
        running_counts(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def finished_epochs(spark: SparkSession, sink: str) -> list[str]:
    """Names of the completely written folders in ``sink``, oldest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(
        str(s.getPath().getName()) for s in fs.listStatus(path)
        if s.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )


def latest_votes(spark: SparkSession, sink: str) -> DataFrame:
    """The vote table after the newest finished micro-batch: per post, its counts from the latest epoch holding it."""
    done = finished_epochs(spark, sink)
    if not done:
        empty = spark.createDataFrame([], "text string, count_yes bigint, count_no bigint, annotator_count bigint")
        return finish_votes(empty)
    batches = spark.read.option("basePath", sink).parquet(*[f"{sink}/{d}" for d in done])
    newest = batches.groupBy("text").agg(
        F.max_by(F.struct("count_yes", "count_no", "annotator_count"), F.col("epoch")).alias("_c"))
    return finish_votes(newest.select("text", "_c.count_yes", "_c.count_no", "_c.annotator_count"))


def stream_votes(spark: SparkSession, source: str, state_dir: str | None = None, max_files_per_trigger: int = 1,
                 file_name: str | None = None) -> DataFrame:
    """Run the vote stream over everything available at ``source`` and return the final vote table.

    ``state_dir`` holds the checkpoint and the per-batch outputs; reusing it
    resumes a previous run.  By default a fresh folder under the shared
    checkpoint folder is used.
    """
    base = state_dir or work_dir(spark, "vote-stream")
    query = start_vote_stream(spark, source, f"{base}/checkpoint", f"{base}/votes", max_files_per_trigger, file_name)
    query.awaitTermination()
    return latest_votes(spark, f"{base}/votes")


def annotation_stream_vote(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Majority votes of the training annotations, maintained as they stream in.

    The table may be one file or a folder of them.  With a ``state_dir`` a later run
    goes on where the last one stopped.  The complete vote table is written beside
    the state, under a new name each run, and returned from there.
    """
    base = state_dir or work_dir(spark, "vote-stream")
    table = f"{base}/table-{uuid.uuid4().hex}"
    # A stream's plain path must be a folder; a pattern may match a single file too.
    source = f"{data_dir.rstrip('/')}/tweet_annotations.parque[t]"
    stream_votes(spark, source, base, max_files_per_trigger=64).write.parquet(table)
    return spark.read.parquet(table)
