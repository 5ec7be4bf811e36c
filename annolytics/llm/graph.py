"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annolytics.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) to one row per node that has an edge: node, root (the component's smallest node).

    Each pass hangs every node's larger neighbours, then its smaller ones, on the
    smallest of them, and is written to the shared folder.  It ends when the table
    no longer changes.
    """
    spark = edges.sparkSession

    def stored(table: DataFrame):
        folder = work_dir(spark, "stars")
        table.write.parquet(folder)
        table = spark.read.parquet(folder)
        return table, table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    table, state = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .filter("a != b").distinct())
    while True:
        both = table.unionByName(table.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
        table, after = stored(small.unionByName(lowest.withColumnRenamed("m", "b")).distinct())
        if after == state:
            break
        state = after
    return table.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        table.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
