"""Exact deduplication with streaming keyed state.

The rows' digests run through a streaming aggregation whose state, one entry per
digest, lies on disk (RocksDB) and never expires: digest, identifier and place of
the row to keep, and the size of the group.  The state is then read as a table.
For every digest hit the full texts are compared; texts that differ under one
digest are grouped anew by the text itself.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.llm.text import documents
from annolytics.session import work_dir

SALTS = 16  # tasks that share the texts of one digest
# State on disk; many small stores should not reserve space ahead.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def located(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__place``, the file and row number of each row.

    A table that does not come straight from files is written to the shared folder first.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn("__place", place)
    except AnalysisException:
        folder = work_dir(docs.sparkSession, "located")
        docs.write.parquet(folder)
        return docs.sparkSession.read.parquet(folder).withColumn("__place", place)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def digest_state(rows: DataFrame) -> DataFrame:
    """One row per digest of ``rows`` (digest, id, place): digest, keep (largest id, then place), group_size."""
    spark = rows.sparkSession
    folder = work_dir(spark, "digests")
    rows.write.parquet(f"{folder}/rows")
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = (
            spark.readStream.schema(rows.schema).parquet(f"{folder}/rows")
            .groupBy("digest").agg(F.max(F.struct("id", "place")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
            .writeStream.format("noop").outputMode("update").trigger(availableNow=True)
            .option("checkpointLocation", f"{folder}/state").start())
        query.awaitTermination()
        state = spark.read.format("statestore").load(f"{folder}/state")
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    keep, size = state.schema["value"].dataType.names
    return state.select("key.digest", F.col("value")[keep].alias("keep"), F.col("value")[size].alias("group_size"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text", digest=sha256) -> DataFrame:
    """``docs`` with keep_id, group_size and kept; of rows with equal text one is kept.

    The row with the largest ``id_col`` stays; of several rows with that id, the one
    stored last.  A null text equals an empty one, and a null id is smaller than any
    other.  Columns of those names in ``docs`` are replaced.
    """
    rows = located(docs.drop("keep_id", "group_size", "kept")).withColumn("__digest", digest(F.coalesce(F.col(text), F.lit(""))))
    narrow = rows.select(F.col("__digest").alias("digest"), F.col(id_col).alias("id"), F.col("__place").alias("place"))
    state = digest_state(narrow)

    # Full bytes: all texts under a digest are equal if the smallest equals the largest.
    body = F.coalesce(F.col(text), F.lit(""))
    # A digest's rows are dealt over several tasks, which then hand on two texts each.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("__salt")
    hits = (rows.select("__digest", body.alias("__body"), F.col(id_col).alias("id"), F.col("__place").alias("place"),
                        F.pmod(F.xxhash64("__place"), F.lit(SALTS)).cast("int").alias("__salt"))
            .join(state.filter("group_size > 1").select(F.col("digest").alias("__digest"), salts), ["__digest", "__salt"]))
    ends = [F.min("__body").alias("low"), F.max("__body").alias("high")]
    unequal = (hits.groupBy("__digest", "__salt").agg(*ends).groupBy("__digest").agg(F.min("low").alias("low"), F.max("high").alias("high"))
               .filter("low != high").select("__digest"))
    folder = work_dir(docs.sparkSession, "unequal")
    unequal.write.parquet(folder)
    unequal = docs.sparkSession.read.parquet(folder)

    marked = rows.join(state.withColumnRenamed("digest", "__digest"), "__digest", "left")
    if not unequal.isEmpty():
        by_text = (hits.join(unequal, "__digest").groupBy("__digest", "__body")
                   .agg(F.max(F.struct("id", "place")).alias("keep2"), F.count(F.lit(1)).alias("size2")))
        marked = (marked.withColumn("__body", body).join(by_text, ["__digest", "__body"], "left")
                  .withColumns({"keep": F.coalesce("keep2", "keep"), "group_size": F.coalesce("size2", "group_size")})
                  .drop("keep2", "size2", "__body"))
    return (marked.withColumns({"keep_id": F.col("keep.id"), "kept": F.col("keep.place") == F.col("__place")})
            .drop("keep", "__place", "__digest"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return mark_copies(docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
