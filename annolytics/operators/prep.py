"""Feature preparation: correlation ranking, constant columns, cleaning of bad
numbers, standardisation, stratified splitting and SMOTE balancing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annolytics.operators.ordering import ordinal_ids
from annolytics.session import cut_lineage


def finite(col: Column) -> Column:
    """True for a non-null, non-NaN, finite number."""
    d = col.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != float("inf"))


def sanitize(df: DataFrame, cols: list[str], fill: float = 0.0) -> DataFrame:
    """Replace null, NaN and +-Infinity in ``cols`` by ``fill`` (``fillna`` would miss infinities)."""
    return df.withColumns({c: F.when(finite(F.col(c)), F.col(c).cast("double")).otherwise(F.lit(fill)) for c in cols})


def unpivot(df: DataFrame, cols: list[str], keep: list[str], name: str = "feature", value: str = "x") -> DataFrame:
    """One row per (input row, column) with the column's value as a double."""
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*keep, F.explode(arr).alias("_u")).select(*keep, f"_u.{name}", f"_u.{value}")


def feature_correlation(df: DataFrame, cols: list[str], y: str = "y") -> DataFrame:
    """Pearson r of each column with ``y`` over rows where the column is finite; 0 if constant or < 2 rows.

    Ranked by |r| descending (rounded to 12 places so float noise cannot
    reorder ties), then feature name.
    """
    long = unpivot(df, cols, [y]).filter(finite(F.col("x")) & F.col(y).isNotNull())
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_n"),
        F.covar_samp("x", F.col(y).cast("double")).alias("_cov"),
        F.stddev_samp("x").alias("_sx"),
        F.stddev_samp(F.col(y).cast("double")).alias("_sy"),
    )
    r = F.when((F.col("_n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    present = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    out = present.join(stats.select("feature", r.alias("r")), "feature", "left").withColumn("r", F.coalesce("r", F.lit(0.0)))
    w = Window.orderBy(F.desc(F.round(F.abs("r"), 12)), F.asc("feature"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def constant_features(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns whose non-null values are all equal (or absent), with the constant."""
    long = unpivot(df, cols, []).filter(F.col("x").isNotNull())
    stats = long.groupBy("feature").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    present = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    joined = present.join(stats, "feature", "left")
    return joined.filter(F.col("_lo").isNull() | (F.col("_lo") == F.col("_hi"))).select("feature", F.col("_lo").alias("value"))


def fit_scaler(train: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Training mean and sample deviation per column, from one aggregate row (two numbers per column).

    Fitting once and applying literals keeps every scored split a plain
    projection instead of re-running the training aggregate inside each plan.
    """
    row = train.agg(*[F.avg(c).alias(f"{c}_mean") for c in cols], *[F.stddev_samp(c).alias(f"{c}_sd") for c in cols]).first()
    return {c: (row[f"{c}_mean"], row[f"{c}_sd"]) for c in cols}


def apply_scaler(df: DataFrame, scaler: dict[str, tuple[float | None, float | None]], cols: list[str]) -> DataFrame:
    """z = (x - mean) / sd with the fitted values; 0 when sd is 0 or undefined."""
    z = {}
    for c in cols:
        mean, sd = scaler[c]
        if sd is None or mean is None or not sd > 0:
            z[c] = F.lit(0.0)
        else:
            z[c] = (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(sd))
    return df.withColumns(z)


def seeded_uniform(seed: int, *cols: Column) -> Column:
    """A uniform number in [0, 1) from a hash of the seed and ``cols``; independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_split(df: DataFrame, key: str, stratum: Column, p: float = 0.8, seed: int = 42) -> DataFrame:
    """``part`` = train for ceil(p * n) of the n rows of each stratum, chosen by a seeded hash; test otherwise.

    Rows sharing a key (repeated rows) get the same side.  Repeated keys are drawn
    first; single ones then fill the train part to its exact size.  They are
    numbered in hash order within each stratum by the bucketed ordinal, so a
    stratum holding most rows is still numbered in parallel.
    """
    keys = df.groupBy(key, stratum.alias("_s")).agg(F.count(F.lit(1)).alias("_w")).withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    drawn = (F.col("_w") > 1) & (seeded_uniform(seed, F.col(key)) < p)
    sizes = keys.groupBy("_s").agg(
        (F.ceil(F.round(F.sum("_w") * p, 9)) - F.coalesce(F.sum(F.when(drawn, F.col("_w"))), F.lit(0))).alias("_n")).withColumnRenamed("_s", "_s2")
    numbered = ordinal_ids(keys.filter("_w = 1"), ["_h", key], "_rank", restart_cols=["_s"], bucket_col="_h")
    singles = numbered.join(F.broadcast(sizes), F.col("_s").eqNullSafe(F.col("_s2"))).select(
        key, "_s", F.when(F.col("_rank") <= F.col("_n"), "train").otherwise("test").alias("part"))
    cut = singles.unionByName(keys.filter("_w > 1").select(key, "_s", F.when(drawn, "train").otherwise("test").alias("part")))
    parts = cut.select(F.col(key).alias("_key"), F.col("_s").alias("_ps"), "part")
    staged = df.select(key, stratum.alias("_s"))
    out = staged.join(parts, (F.col(key) == F.col("_key")) & F.col("_s").eqNullSafe(F.col("_ps")))
    return out.select(key, "part")


def smote(df: DataFrame, key: str, cols: list[str], label: str, k: int = 5, seed: int = 123) -> DataFrame:
    """Add synthetic minority rows x + u (n - x) until both classes have equal counts.

    ``n`` is one of the ``k`` nearest other minority rows of ``x`` (Euclidean),
    drawn with ``u`` in [0, 1) from seeded hashes, so results are repeatable.
    Neighbours are exact (see :func:`exact_neighbours`); rows with identical
    features are collapsed first, so a feature vector shared by many rows is a
    single point with a multiplicity.  Output: label, synthetic flag, features.
    """
    # Features are costly to derive and read many times below.
    df = cut_lineage(df.select(F.col(key).alias("_k"), label, F.array(*[F.col(c).cast("double") for c in cols]).alias("f")))
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    base = df.select(label, F.lit(False).alias("synthetic"), F.col("f").alias("features"))
    if len(counts) < 2:
        return base
    counts = sorted(counts, key=lambda r: (r["n"], str(r[label])))
    minority, n_min, n_maj = counts[0][label], counts[0]["n"], counts[-1]["n"]
    need = n_maj - n_min
    if need == 0 or n_min < 2:
        return base
    slots = min(k, n_min - 1)
    mino = df.filter(F.col(label) == minority).select("_k", "f")
    vectors = mino.groupBy("f").agg(F.count(F.lit(1)).alias("m"))
    vectors = vectors.withColumn("_h", F.xxhash64(F.lit(seed), F.col("f")))
    vectors = cut_lineage(ordinal_ids(vectors, ["_h"], "v", bucket_col="_h").select("v", "f", "m"))

    rows = mino.withColumn("_h", F.xxhash64(F.lit(seed), F.col("_k"), F.col("f")))
    rows = ordinal_ids(rows, ["_h", "_k"], "i", bucket_col="_h").select("i", "f")
    per_base = need // n_min
    extra = need % n_min
    reps = F.lit(per_base) + F.when(F.col("i") <= extra, 1).otherwise(0)
    draws = rows.select("i", "f", F.explode(F.sequence(F.lit(1), reps)).alias("rep")).filter(reps > 0)
    draws = draws.join(vectors.select("f", "v", "m"), "f")
    pick = (F.pmod(F.xxhash64(F.lit(seed + 1), "i", "rep"), F.lit(slots)) + 1).cast("int")
    draws = draws.withColumn("nb", pick).withColumn("u", seeded_uniform(seed + 2, F.col("i"), F.col("rep")))
    # Slots 1 .. m - 1 are the row's own copies (distance 0); later slots come from other vectors.
    draws = cut_lineage(draws.withColumn("slot", F.col("nb") - (F.col("m") - 1)))
    # Neighbours are searched only for vectors that some draw needs beyond its copies.
    wanted = draws.filter(F.col("slot") > 0).select("v").distinct()
    neighbours = exact_neighbours(vectors, len(cols), slots, wanted=wanted)
    chosen = draws.join(neighbours, ["v", "slot"], "left")
    g = F.when(F.col("slot") <= 0, F.col("f")).otherwise(F.col("g"))
    synth = chosen.select(
        F.lit(minority).alias(label),
        F.lit(True).alias("synthetic"),
        F.zip_with("f", g, lambda a, b: a + F.col("u") * (b - a)).alias("features"),
    )
    return base.unionByName(synth)


def smote_sample(df: DataFrame, key: str, cols: list[str], label: str, k: int = 5, seed: int = 123) -> DataFrame:
    """:func:`smote` for a table of bounded size, such as the sample a classifier is fitted on.

    The minority rows are sent to every task, which finds neighbours by plain
    distances; the caller bounds their number.  Output: label, features.
    """
    feats = F.array(*[F.col(c).cast("double") for c in cols])
    base = df.select(label, feats.alias("features"))
    counts = sorted(((r["count"], str(r[label]), r[label]) for r in df.groupBy(label).count().collect()))
    if len(counts) < 2 or counts[0][0] < 2 or counts[0][0] == counts[-1][0]:
        return base
    n, need, minority = counts[0][0], counts[-1][0] - counts[0][0], counts[0][2]
    rows = df.filter(F.col(label) == minority).select(F.col(key).alias("_k"), feats.alias("f"))
    pool = df.sparkSession.sparkContext.broadcast(
        np.array([r["f"] for r in rows.orderBy(F.xxhash64(F.lit(seed), "_k"), "_k").collect()]))

    def between(batches):
        points = pool.value
        squares = (points ** 2).sum(axis=1)
        for batch in batches:
            made = []
            for i, pick, u in zip(batch["i"], batch["pick"], batch["u"]):
                gap = squares - 2 * points @ points[i]
                gap[i] = np.inf
                nearest = np.argsort(gap, kind="stable")[pick]
                made.append(points[i] + u * (points[nearest] - points[i]))
            yield pd.DataFrame({"features": made})

    draws = df.sparkSession.range(need).select(
        (F.col("id") % n).alias("i"), F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(min(k, n - 1))).alias("pick"),
        seeded_uniform(seed + 2, F.col("id")).alias("u"))
    made = draws.mapInPandas(between, "features array<double>")
    return base.unionByName(made.select(F.lit(minority).alias(label), "features"))


def _cell_tree(sample: np.ndarray, cells: int) -> list[tuple[int, float]]:
    """Axis and threshold of each inner node, level by level, halving ``sample`` along its widest axis."""
    tree, level = [], [sample]
    while len(level) < cells:
        halves = []
        for part in level:
            axis = int(np.argmax(part.var(axis=0))) if len(part) else 0
            cut = float(np.median(part[:, axis])) if len(part) else 0.0
            tree.append((axis, cut))
            halves += [part[part[:, axis] <= cut], part[part[:, axis] > cut]]
        level = halves
    return tree


def _cell_of(x: np.ndarray, tree: list[tuple[int, float]]) -> np.ndarray:
    """The leaf of ``tree`` that holds each row of ``x``."""
    if not tree:
        return np.zeros(len(x), dtype=np.int64)
    axis, cut = np.array([t[0] for t in tree]), np.array([t[1] for t in tree])
    node, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
    while len(x) and node[0] < len(tree):
        node = 2 * node + 1 + (x[rows, axis[node]] > cut[node])
    return node - len(tree)


def _nearest_in_cell(slots: int):
    """Per query of a cell: its ``slots`` nearest other points there, those that tie with the last included."""
    def search(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(points):
            g, ids, copies = np.stack(points["f"].to_numpy()), points["v"].to_numpy(), points["m"].to_numpy()
            for start in range(0, len(queries), 256):
                part = queries.iloc[start:start + 256]
                f, v = np.stack(part["f"].to_numpy()), part["v"].to_numpy()
                d = np.zeros((len(f), len(g)))
                for t in range(g.shape[1]):
                    d += (f[:, t, None] - g[None, :, t]) ** 2
                d = np.sqrt(d)
                d[v[:, None] == ids[None, :]] = np.inf
                last = np.partition(d, slots - 1, axis=1)[:, slots - 1] if len(g) > slots else np.full(len(f), np.inf)
                q, j = np.nonzero((d <= np.minimum(last, part["r"].to_numpy())[:, None]) & (d < np.inf))
                found.append(pd.DataFrame({"v": v[q], "m": part["m"].to_numpy()[q], "j": ids[j], "g": pd.Series(list(g[j]), dtype=object),
                                           "m_j": copies[j], "d": d[q, j]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["v", "m", "j", "g", "m_j", "d"], dtype=object)
    return search


def _fill_slots(pairs: DataFrame, need: Column) -> DataFrame:
    """Per query ``v``: neighbours ordered by (distance, id) with weights ``m_j``, cut where ``need`` slots are filled.

    Adds ``_cum`` (weight up to and including the row) and ``_needed``.
    """
    w = Window.partitionBy("v").orderBy("d", "j").rowsBetween(Window.unboundedPreceding, 0)
    staged = pairs.withColumn("_cum", F.sum("m_j").over(w)).withColumn("_needed", need)
    return staged.filter(F.col("_cum") - F.col("m_j") < F.col("_needed"))


def exact_neighbours(vectors: DataFrame, dim: int, slots: int, wanted: DataFrame | None = None, cell_size: int = 2000) -> DataFrame:
    """Exact nearest other rows of each distinct vector, as ``(v, slot, g)`` for slots after its own copies.

    ``vectors`` holds distinct points ``(v, f, m)`` with multiplicity ``m``, numbered
    from 1 in an order that has nothing to do with ``f``; a point needs
    ``slots - (m - 1)`` neighbour rows besides its own copies.  ``wanted`` (column
    ``v``) optionally limits the queries; every point is still a candidate neighbour.

    1. Space is halved along the widest axis until a cell holds about
       ``cell_size`` points; a sample of some points a cell gives the cuts.
    2. The neighbours in a query's own cell bound the distance ``r`` of the last
       one needed (unbounded when the cell holds too few rows).
    3. The query visits each other cell whose points' bounding box comes within ``r``.
    The result equals a brute force search (ties broken by vector id).
    """
    need = F.lit(slots) - (F.col("m") - 1)
    cells = -(-vectors.count() // cell_size)
    sample = vectors.filter(F.col("v") <= 32 * cells).orderBy("v").select("f").collect()
    tree = _cell_tree(np.array([r["f"] for r in sample]).reshape(-1, dim), cells)

    @F.pandas_udf("long")
    def cell_of(f: pd.Series) -> pd.Series:
        return pd.Series(_cell_of(np.stack(f.to_numpy()), tree) if len(f) else [], dtype="int64")

    points = cut_lineage(vectors.select("v", "f", "m", cell_of("f").alias("cell")))
    queries = points.filter(need > 0)
    if wanted is not None:
        queries = queries.join(wanted, "v", "left_semi")
    edges = points.groupBy("cell").agg(F.array(*[F.min(F.col("f")[t]) for t in range(dim)]).alias("lo"),
                                       F.array(*[F.max(F.col("f")[t]) for t in range(dim)]).alias("hi")).orderBy("cell").collect()
    names, lo, hi = (np.array([r[c] for r in edges]) for c in ("cell", "lo", "hi"))

    @F.pandas_udf("array<long>")
    def others_within(f: pd.Series, r: pd.Series, own: pd.Series) -> pd.Series:
        visits = []
        for x, reach, cell in zip(f, r, own):
            gap = np.maximum(np.maximum(lo - x, x - hi), 0.0)
            # A little slack keeps points at distance exactly r despite rounding.
            near = np.sqrt((gap ** 2).sum(axis=1)) <= reach * (1 + 1e-9) + 1e-12
            visits.append(names[near & (names != cell)])
        return pd.Series(visits, dtype=object)

    def search(visits: DataFrame) -> DataFrame:
        found = visits.select(*[F.col(c).alias(c) for c in ("cell", "v", "f", "m", "r")]).groupBy("cell").cogroup(points.groupBy("cell")).applyInPandas(
            _nearest_in_cell(slots), "v long, m long, j long, g array<double>, m_j long, d double")
        return cut_lineage(found)

    inside = search(queries.withColumn("r", F.lit(float("inf"))))
    radius = _fill_slots(inside, need).groupBy("v").agg(F.max("d").alias("_r"), F.max("_cum").alias("_got"), F.first("_needed").alias("_nd"))
    radius = radius.filter("_got >= _nd").select("v", F.col("_r").alias("r"))
    bounded = queries.join(radius, "v", "left").withColumn("r", F.coalesce("r", F.lit(float("inf"))))
    outside = search(bounded.withColumn("cell", F.explode(others_within("f", "r", "cell"))))

    kept = _fill_slots(inside.unionByName(outside), need)
    first = F.col("_cum") - F.col("m_j") + 1
    last = F.least(F.col("_cum"), F.col("_needed"))
    return kept.select("v", "g", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("slot"))
