"""Daily label volume and yes rate, kept up to date while annotations arrive as a stream.

Deliveries repeat rows and bring others late, so the stream remembers every ``row_id``
it has counted and never lets one expire.  This state grows with the table and lies on
disk; the counts themselves, one row per day and language, are written anew by every
micro-batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.operators.label_events import usable_label
from annolytics.session import work_dir
from annolytics.streaming.votes import TRAIN_SCHEMA, finished_epochs

PROGRESS = "day date, lang string, labels bigint, unusable bigint, yes_rate double"

LABELLING_PROGRESS_SQL = """
WITH e AS (SELECT DISTINCT row_id, CAST(labelled_at AT TIME ZONE 'UTC' AS DATE) AS day, lang, lower(trim(label_task1_1, ' ')) AS label
           FROM tweet_annotations)
SELECT day, lang, count(*) AS labels, count(*) FILTER (label IS NULL OR label NOT IN ('yes', 'no')) AS unusable,
       count(*) FILTER (label = 'yes') / nullif(count(*) FILTER (label IN ('yes', 'no')), 0) AS yes_rate
FROM e GROUP BY day, lang
"""


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB rather than in memory."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def daily_progress(rows: DataFrame, label: str = "label_task1_1") -> DataFrame:
    """Labels, unusable ones and the yes rate per UTC day and language; rows with equal ``row_id`` count once."""
    usable = usable_label(F.col(label))
    day = F.date_from_unix_date(F.floor(F.unix_micros("labelled_at") / 86_400_000_000).cast("int"))
    return rows.dropDuplicates(["row_id"]).groupBy(day.alias("day"), "lang").agg(
        F.count(F.lit(1)).alias("labels"), F.count_if(usable.isNull()).alias("unusable"),
        F.avg((usable == "yes").cast("int")).alias("yes_rate"))


def stream_progress(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Count everything at ``source`` that ``state_dir`` has not counted yet; the table after the newest micro-batch.

    ``state_dir`` holds the checkpoint and the tables, so a stopped run goes on where it
    was.  A micro-batch that is run again replaces its own table.
    """
    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/progress/epoch={epoch:012d}")

    with state_on_disk(spark):
        rows = spark.readStream.schema(TRAIN_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
        daily_progress(rows).writeStream.outputMode("complete").option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(
            write_batch).trigger(availableNow=True).start().awaitTermination()
    done = finished_epochs(spark, f"{state_dir}/progress")
    return spark.read.parquet(f"{state_dir}/progress/{done[-1]}") if done else spark.createDataFrame([], PROGRESS)


def labelling_progress_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily label volume and yes rate per language of the training annotations, as they stream in.

    With a ``state_dir`` a later run counts only what has arrived since.  The complete
    table is written beside the state, under a new name each run, and returned from there.
    """
    base = state_dir or work_dir(spark, "labelling-progress")
    table = f"{base}/table-{uuid.uuid4().hex}"
    # A stream's plain path must be a folder; a pattern may match a single file too.
    source = f"{data_dir.rstrip('/')}/tweet_annotations.parque[t]"
    stream_progress(spark, source, base, max_files_per_trigger=64).write.parquet(table)
    return spark.read.parquet(table)
