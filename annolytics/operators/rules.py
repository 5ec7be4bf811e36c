"""Association rules from annotation item sets to the label.

Transactions are annotation rows; copies of a row (same row id) are counted
with a multiplicity instead of being repeated.  Mining is level-wise (Apriori):
level-1 items below the support count are removed from every transaction
before pairs are formed, and a triple is counted only when all three of its
pairs are frequent.  The frequent items are sent to the tasks: an item with count
at least s * N can occur at most (total items) / (s * N) times over, so its
size is bounded by the mean transaction length divided by the support, not by
the number of transactions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annolytics.operators.ordering import attach_totals

DEMOGRAPHIC_PREFIXES = ["Gender=", "Age=", "Education=", "Ethnicity=", "Country="]
LABEL_ITEMS = ["Label=YES", "Label=NO"]
MATRIX = 4_000_000  # entries of the item columns held at a time


def build_transactions(rows: DataFrame, tokens: DataFrame, key: str = "doc_key") -> DataFrame:
    """(row_id, items): demographic items, the label item and the row text's non-empty tokens, distinct and sorted.

    ``rows`` has canonical columns and ``key``; ``tokens`` maps ``key`` to ``tokens``.
    """
    demo = F.filter(
        F.array(
            F.concat(F.lit("Gender="), F.col("gender")),
            F.concat(F.lit("Age="), F.col("age")),
            F.concat(F.lit("Education="), F.col("education")),
            F.concat(F.lit("Ethnicity="), F.col("ethnicity")),
            F.concat(F.lit("Country="), F.col("country")),
        ),
        lambda x: x.isNotNull(),
    )
    lab = F.when(F.upper(F.col("label")) == "YES", F.lit("Label=YES")).otherwise(F.lit("Label=NO"))
    joined = rows.filter(F.col("label").isNotNull()).join(tokens.select(key, "tokens"), key, "left")
    toks = F.filter(F.coalesce(F.col("tokens"), F.array().cast("array<string>")), lambda t: t != "")
    items = F.array_sort(F.array_distinct(F.concat(demo, F.array(lab), toks)))
    return joined.select("row_id", items.alias("items"))


def _weighted(tx: DataFrame) -> DataFrame:
    """One row per row id with multiplicity ``w``, label item ``lab`` and non-label items ``x``."""
    grouped = tx.groupBy("row_id").agg(F.first("items").alias("items"), F.count(F.lit(1)).alias("w"))
    lab = F.element_at(F.filter("items", lambda i: i.isin(*LABEL_ITEMS)), 1)
    return grouped.select(
        "row_id", "w", lab.alias("lab"), F.filter("items", lambda i: ~i.isin(*LABEL_ITEMS)).alias("x")
    )


def _label_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("w").alias("n_x"),
        F.sum(F.when(F.col("lab") == "Label=YES", F.col("w")).otherwise(0)).alias("n_yes"),
        F.sum(F.when(F.col("lab") == "Label=NO", F.col("w")).otherwise(0)).alias("n_no"),
    )


def _set_counts(wt: DataFrame, items: list[str], together: np.ndarray, size: int) -> DataFrame:
    """Counts (lhs, n_x, n_yes, n_no) of all sets of two or three ``items`` whose pairs are in ``together``.

    Each item is a column of zeros and ones over a batch of transactions, so the product
    of the columns with each other counts all pairs at once; for triples, over the
    transactions that hold their first item.  A batch hands on one row for each set that
    it holds, whatever the number of transactions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows = pa.array(items, pa.string()), max(1, MATRIX // max(len(items), 1))
        later = np.triu(together, 1)
        for batch in (b.slice(i, rows) for b in batches for i in range(0, len(b), rows)):
            lists = batch.column("x")
            item = pc.index_in(lists.flatten(), names)
            row = pc.list_parent_indices(lists).to_numpy()
            held = item.is_valid().to_numpy(zero_copy_only=False)
            columns = np.zeros((len(batch), len(items)))
            columns[row[held], item.drop_null().to_numpy()] = 1
            # Whole numbers far below 2 ** 53 add up exactly.
            weight = batch.column("w").to_numpy().astype(float)[:, None]
            yes = weight * pc.equal(batch.column("lab"), "Label=YES").to_numpy(zero_copy_only=False)[:, None]
            for first in range(len(items)) if size == 3 else [None]:
                here = slice(None) if first is None else np.flatnonzero(columns[:, first])
                others = np.arange(len(items)) if first is None else np.flatnonzero(later[first])
                part = columns[here][:, others]
                n = (part * weight[here]).T @ part
                a, b = np.nonzero(later[np.ix_(others, others)] & (n > 0))
                if not len(a):
                    continue
                n_yes = (part * yes[here]).T @ part
                sets = [names.take(pa.array(others[i])) for i in (a, b)]
                if first is not None:
                    sets = [names.take(pa.array(np.full(len(a), first))), *sets]
                flat = pa.array(np.column_stack([np.arange(len(a)) + k * len(a) for k in range(size)]).ravel())
                lhs = pa.ListArray.from_arrays(pa.array(np.arange(len(a) + 1) * size, pa.int32()), pa.concat_arrays(sets).take(flat))
                yield pa.RecordBatch.from_arrays(
                    [lhs, pa.array(n[a, b].astype(np.int64)), pa.array(n_yes[a, b].astype(np.int64))], ["lhs", "n", "yes"])

    counted = wt.select("x", "w", "lab").mapInArrow(run, "lhs array<string>, n long, yes long")
    return counted.groupBy("lhs").agg(F.sum("n").alias("n_x"), F.sum("yes").alias("n_yes")).withColumn("n_no", F.col("n_x") - F.col("n_yes"))


def mine_label_rules(tx: DataFrame, min_support: float = 0.005, min_confidence: float = 0.6,
                     max_len: int = 3) -> DataFrame:
    """Rules X -> label with |X| <= max_len (X may be empty); support, confidence, lift and count."""
    if max_len > 3:
        raise ValueError("max_len above 3 is not supported")
    wt = _weighted(tx).cache()
    totals = wt.agg(
        F.sum("w").alias("_N"),
        F.sum(F.when(F.col("lab") == "Label=YES", F.col("w")).otherwise(0)).alias("_yes"),
        F.sum(F.when(F.col("lab") == "Label=NO", F.col("w")).otherwise(0)).alias("_no"),
    )
    min_count = F.col("_N") * F.lit(min_support)

    levels = []
    # Empty left-hand side.
    levels.append(totals.select(F.array().cast("array<string>").alias("lhs"), F.col("_N").alias("n_x"),
                                F.col("_yes").alias("n_yes"), F.col("_no").alias("n_no")))
    frequent: list[str] = []
    if max_len >= 1:
        singles = wt.select("w", "lab", F.explode("x").alias("a"))
        c1 = attach_totals(_label_counts(singles, ["a"]), totals).filter(F.col("n_x") >= min_count).cache()
        frequent = sorted(r["a"] for r in c1.select("a").collect())
        levels.append(c1.select(F.array("a").alias("lhs"), "n_x", "n_yes", "n_no"))
    together = np.ones((len(frequent), len(frequent)), bool)
    for size in range(2, max_len + 1):
        found = attach_totals(_set_counts(wt, frequent, together, size), totals).filter(F.col("n_x") >= min_count).cache()
        levels.append(found.select("lhs", "n_x", "n_yes", "n_no"))
        if size < max_len:
            pairs = np.searchsorted(frequent, [r["lhs"] for r in found.select("lhs").collect()] or np.zeros((0, 2), str))
            together[:] = False
            together[pairs[:, 0], pairs[:, 1]] = together[pairs[:, 1], pairs[:, 0]] = True

    sets = levels[0]
    for lv in levels[1:]:
        sets = sets.unionByName(lv)
    per_label = sets.select(
        "lhs", "n_x",
        F.explode(F.array(
            F.struct(F.lit("Label=YES").alias("rhs"), F.col("n_yes").alias("count")),
            F.struct(F.lit("Label=NO").alias("rhs"), F.col("n_no").alias("count")),
        )).alias("r"),
    ).select("lhs", "n_x", "r.rhs", "r.count")
    staged = attach_totals(per_label, totals)
    rhs_share = F.when(F.col("rhs") == "Label=YES", F.col("_yes")).otherwise(F.col("_no")) / F.col("_N")
    staged = staged.select(
        "lhs", "rhs", F.col("count").cast("long").alias("count"),
        (F.col("count") / F.col("_N")).alias("support"),
        (F.col("count") / F.col("n_x")).alias("confidence"),
        rhs_share.alias("_share"),
    )
    rules = staged.filter((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))
    return rules.select("lhs", "rhs", "count", "support", "confidence", (F.col("confidence") / F.col("_share")).alias("lift"))


def top_rules(rules: DataFrame, k_overall: int = 10, k_demo: int = 25, k_demo_no: int = 10) -> DataFrame:
    """Top rules by lift (ties: support desc, lhs joined by ',' asc, rhs) in three lists."""
    from annolytics.operators.text import top_k

    has_demo = F.exists("lhs", lambda i: reduce(lambda a, b: a | b, [i.startswith(p) for p in DEMOGRAPHIC_PREFIXES]))
    staged = rules.withColumn("_j", F.array_join("lhs", ","))
    order = [F.desc("lift"), F.desc("support"), F.asc("_j"), F.asc("rhs")]
    lists = [
        ("overall", staged, k_overall),
        ("demographic", staged.filter(has_demo), k_demo),
        ("demographic_no", staged.filter(has_demo & (F.col("rhs") == "Label=NO")), k_demo_no),
    ]
    out = None
    for name, df, k in lists:
        part = top_k(df, order, k).select(F.lit(name).alias("list"), "rank", "lhs", "rhs", "lift", "support", "confidence")
        out = part if out is None else out.unionByName(part)
    return out
