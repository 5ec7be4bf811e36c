"""Rater bias features: a least-squares model of a rater's positive rate from
demographic codes, the mean modelled rate of demographically nearest raters,
and a confidence from the mean distance to all raters.

Distances are taken between distinct code vectors (profiles) weighted by their
rater counts; the number of profiles is bounded by the product of the
attribute domain sizes, whatever the number of raters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annolytics.operators.classify import with_vector
from annolytics.session import cut_lineage

CODE_COLUMNS = ["gender_code", "age_code", "ethnicity_code", "education_code", "country_code"]


def _all_known(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def bias_model(codes: DataFrame, profile: DataFrame, cols: list[str] = CODE_COLUMNS, rate: str = "positive_rate") -> DataFrame:
    """OLS with intercept of ``rate`` on ``cols`` over raters with all values; predictions for every rater.

    Predictions are clipped to [0, 1]; a rater with a null code gets null.
    """
    fit_rows = codes.join(profile.select("annotator_id", rate), "annotator_id").filter(_all_known(cols) & F.col(rate).isNotNull())
    train = with_vector(fit_rows, cols).select("features", F.col(rate).alias("label"))
    model = LinearRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False,
                             solver="auto").fit(train)
    scored = model.transform(with_vector(codes.fillna(0, subset=cols), cols))
    known = codes.select("annotator_id", _all_known(cols).alias("_ok"))
    out = scored.select("annotator_id", "prediction").join(known, "annotator_id")
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    return out.select("annotator_id", F.when(F.col("_ok"), clipped).alias("predicted_sexist_rate"))


FAR = 1 << 62  # sorts after every distance


def _places(own: np.ndarray, table: pa.Table, cols: list[str], k: int) -> Iterator[tuple[float, int, list[dict]]]:
    """For each row of ``own``: summed distance to the raters of ``table``, their number, and the first k + 1 of them.

    Codes are whole numbers, and 60 is a multiple of all counts up to five: so 60 *
    squares / coordinates used orders distances exactly, and equal ones tie.
    """
    codes = np.column_stack([table[c].to_numpy().astype(float) for c in cols])
    raters, weight = table["first"].to_pylist(), table["raters"].to_numpy()
    scale = math.lcm(*range(1, len(cols) + 1))
    for row in own:
        square = (codes - row) ** 2
        used = len(cols) - np.isnan(square).sum(axis=1)
        key = np.where(used > 0, np.nansum(square, axis=1).astype(np.int64) * scale // np.maximum(used, 1), FAR)
        known = used > 0
        far = float((np.sqrt(key[known] * (len(cols) / scale)) * weight[known]).sum())
        # Every profile as near as the (k + 1)th one; each holds at least one rater.
        last = np.partition(key, k)[k] if len(key) > k else key.max()
        near = [{"key": int(key[i]), **rater} for i in np.flatnonzero(key <= last).tolist() for rater in raters[i]]
        yield far, int(weight[known].sum()), sorted(near, key=lambda r: (r["key"], r["position"]))[:k + 1]


def knn_bias(raters: DataFrame, cols: list[str] = CODE_COLUMNS, k: int = 4, block: int = 50_000) -> DataFrame:
    """Mean modelled rate of ordered places 2..k+1 and 1 / (1 + mean distance to all raters).

    ``raters`` has ``annotator_id``, ``position``, the code columns (whole numbers) and
    ``predicted_sexist_rate``.  All raters are ordered by (distance, position),
    nulls last; place 1 is the rater or a twin at distance 0.  The ordered list
    depends only on the rater's code vector, so each distinct vector (profile) is
    compared once with all others: with ``block`` of them at a time, which are sent to
    the tasks together with the first k + 1 raters of each.
    """
    spark = raters.sparkSession
    keyed = raters.withColumns({c: F.col(c).cast("double") for c in cols})
    early = F.row_number().over(Window.partitionBy(*cols).orderBy("position")) <= k + 1
    firsts = keyed.withColumn("_early", early).filter("_early").groupBy(*cols).agg(
        F.collect_list(F.struct("position", F.col("predicted_sexist_rate").alias("rate"))).alias("first"))
    profile = F.struct(*cols).alias("profile")
    weights = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("raters"))
    profiles = cut_lineage(weights.select(profile, "raters").join(firsts.select(profile, "first"), "profile").select(
        "profile.*", "raters", "first"))
    blocks = 1 + profiles.count() // block
    own = profiles.select(*cols).repartition(*cols)

    def compared(number: int) -> DataFrame:
        table = profiles.filter(F.pmod(F.xxhash64(*cols), F.lit(blocks)) == number).toArrow()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in cols])
                found = list(_places(rows, table, cols, k)) if len(table) else []
                if found:
                    far, seen, near = zip(*found)
                    kinds = pa.list_(pa.struct([("key", pa.int64()), ("position", pa.int64()), ("rate", pa.float64())]))
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far), pa.array(seen), pa.array(near, kinds)],
                                                     [*cols, "far", "seen", "near"])

        return own.mapInArrow(run, ", ".join(f"`{c}` double" for c in cols)
                              + ", far double, seen long, near array<struct<key:long,position:long,rate:double>>")

    merged = reduce(DataFrame.unionByName, [compared(i) for i in range(blocks)]).groupBy(*cols).agg(
        F.sum("far").alias("far"), F.sum("seen").alias("seen"), F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))
    rates = F.filter(F.transform(F.slice("near", 2, k), lambda r: r["rate"]), lambda r: r.isNotNull())
    per_profile = merged.select(
        profile, F.try_divide(F.aggregate(rates, F.lit(0.0), lambda a, r: a + r), F.size(rates)).alias("demographic_knn_bias"),
        (1 / (1 + F.try_divide("far", "seen"))).alias("bias_confidence"))
    return keyed.select("annotator_id", profile).join(per_profile, "profile", "left").drop("profile")
