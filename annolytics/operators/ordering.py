"""Order-dependent numbering without a single-partition window.

A window ordered over a whole table moves every row to one task.  These helpers
cut the order into range buckets (bounds from an approximate quantile pass),
number or sum rows inside each bucket in parallel, and add per-bucket offsets
from a table with one row per bucket.  Results do not depend on the bounds or
on partitioning; the bounds only spread the work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _bucket_bounds(df: DataFrame, column: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.select(F.col(column).cast("double").alias(column)).approxQuantile(column, probs, 0.01)
    return sorted({float(b) for b in bounds if b is not None})


def _bucket_expr(column: str, bounds: list[float]) -> Column:
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    value = F.col(column).cast("double")
    return F.coalesce(F.size(F.filter(arr, lambda b: value > b)), F.lit(0))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    right = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_r_{k}"]) for k in keys])
    joined = left.join(F.broadcast(right), cond, "inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def ordinal_ids(
    df: DataFrame,
    order_cols: list[str],
    out_col: str,
    restart_cols: list[str] | tuple = (),
    bucket_col: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``out_col`` = 1..n in ascending ``order_cols`` order, restarting per ``restart_cols``.

    ``bucket_col`` (default the first order column) must be numeric; the columns
    before it in ``order_cols`` must have few values.  Rows that tie on every
    order column get distinct numbers in an unspecified order, so callers pass a
    unique order.  The offsets table has one row per (restart, prefix, bucket)
    and is broadcast; its size is bounded by ``buckets`` times those values.
    """
    restart_cols = list(restart_cols)
    bucket_col = bucket_col or order_cols[0]
    prefix = order_cols[: order_cols.index(bucket_col)]
    bounds = _bucket_bounds(df, bucket_col, buckets)
    staged = df.withColumn("_bkt", _bucket_expr(bucket_col, bounds))
    key = restart_cols + prefix + ["_bkt"]
    counts = staged.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*restart_cols).orderBy(*prefix, "_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = staged.withColumn("_rn", F.row_number().over(Window.partitionBy(*key).orderBy(*order_cols)))
    joined = _null_safe_join(numbered, offsets, key)
    return joined.withColumn(out_col, (F.col("_rn") + F.col("_off")).cast("long")).drop("_bkt", "_rn", "_off")


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: list[str],
    restart_cols: list[str] | tuple = (),
    descending: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    suffix: str = "_cum",
) -> DataFrame:
    """Add inclusive running sums of ``sum_cols`` in ``order_col`` order per ``restart_cols``.

    ``order_col`` must be numeric and unique within a restart group (callers
    aggregate to distinct values first).
    """
    restart_cols = list(restart_cols)
    sort_col = "_ord"
    staged = df.withColumn(sort_col, (-F.col(order_col) if descending else F.col(order_col)).cast("double"))
    bounds = _bucket_bounds(staged, sort_col, buckets)
    staged = staged.withColumn("_bkt", _bucket_expr(sort_col, bounds))
    key = restart_cols + ["_bkt"]
    totals = staged.groupBy(*key).agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*restart_cols).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *key, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    inside = Window.partitionBy(*key).orderBy(sort_col).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.select("*", *[F.sum(c).over(inside).alias(f"_w_{c}") for c in sum_cols])
    joined = _null_safe_join(staged, offsets, key)
    for c in sum_cols:
        joined = joined.withColumn(f"{c}{suffix}", F.col(f"_w_{c}") + F.col(f"_o_{c}"))
    return joined.drop(sort_col, "_bkt", *[f"_w_{c}" for c in sum_cols], *[f"_o_{c}" for c in sum_cols])


def attach_totals(df: DataFrame, totals: DataFrame, on: list[str] | tuple = ()) -> DataFrame:
    """Join per-group totals (one row per ``on`` value, or one row overall) onto ``df``.

    The totals side has one row per group key, which callers keep small (a
    split, a class, an attribute); with no key it is a single row.
    """
    on = list(on)
    if not on:
        return df.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one")
    return df.join(F.broadcast(totals), on)
