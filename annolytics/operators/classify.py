"""Post classifiers as MLlib jobs, and cross-validation over a grid.

Every classifier reads a ``features`` vector and a 0/1 ``label`` and returns a
fitted model whose ``transform`` adds ``probability``; :func:`positive_probability`
extracts the probability of the positive class.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark.ml import Model, Transformer
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annolytics.operators import metrics
from annolytics.operators.forest import Forest
from annolytics.operators.ordering import ordinal_ids
from annolytics.session import work_dir


def with_vector(df: DataFrame, cols: list[str] | None = None, array_col: str | None = None) -> DataFrame:
    """Add a ``features`` vector from numeric columns or from an array column."""
    if array_col is not None:
        return df.withColumn("features", array_to_vector(F.col(array_col)))
    return df.withColumn("features", array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])))


def positive_probability(scored: DataFrame, col: str = "probability") -> DataFrame:
    """Add ``p_yes``, the positive-class probability clipped to [0, 1] (never null)."""
    p = vector_to_array(F.col(col))[1]
    return scored.withColumn("p_yes", F.least(F.greatest(F.coalesce(p, F.lit(0.5)), F.lit(0.0)), F.lit(1.0)))


def fit_lasso(train: DataFrame, reg: float = 0.002154435, alpha: float = 1.0):
    """Elastic-net logistic regression; alpha = 1 is the lasso."""
    return LogisticRegression(elasticNetParam=alpha, regParam=reg, standardization=False, maxIter=200).fit(train)


class PrunedTree(Model):
    """A fitted tree whose leaves carry the yes share of the branch they were merged into."""

    def __init__(self, grown, shares: list[float]):
        super().__init__()
        self.grown, self.shares = grown, shares

    def _transform(self, df: DataFrame) -> DataFrame:
        share = F.element_at(F.lit(self.shares), F.col("_leaf").cast("int") + 1)
        scored = self.grown.transform(df).drop("rawPrediction", "prediction", "probability")
        return scored.withColumn("probability", array_to_vector(F.array(1 - share, share))).drop("_leaf")


def pruned_shares(root, leaves: dict[int, tuple[int, int]], complexity: float) -> list[float]:
    """The yes share per leaf, left to right, after merging branches that improve the fit too little.

    ``leaves`` maps a leaf's number to its (rows, yes rows).  A branch stays when
    its splits lower the number of misclassified rows by at least ``complexity`` times
    the root's for each split.  It also stays when they lower the deviance by more
    than 1.5 log(rows) each, as where a small group is all yes in a table that is
    mostly yes, which changes no row's class.
    """
    def errors(n: int, yes: int) -> int:
        return min(yes, n - yes)

    def deviance(n: int, yes: int) -> float:
        return -2 * sum(k * math.log(k / n) for k in (yes, n - yes) if k)

    rows, yes_rows = (sum(part) for part in zip(*leaves.values()))
    penalty, chance = complexity * errors(rows, yes_rows), 1.5 * math.log(rows)
    shares: list[float] = []

    def visit(node) -> tuple[int, int, float, float]:
        first = len(shares)
        if node.getClass().getSimpleName() == "LeafNode":
            n, yes = leaves.get(first, (0, 0))
            shares.append(yes / n if n else node.prediction())
            return n, yes, errors(n, yes), deviance(n, yes)
        left, right = visit(node.leftChild()), visit(node.rightChild())
        n, yes, cost, misfit = (a + b for a, b in zip(left, right))
        cost, misfit = cost + penalty, misfit + chance
        if n and errors(n, yes) <= cost and deviance(n, yes) <= misfit:
            shares[first:] = [yes / n] * (len(shares) - first)
        # Splits kept for one measure must not make the branch look worse by the other.
        return n, yes, min(cost, errors(n, yes)), min(misfit, deviance(n, yes))

    visit(root)
    return shares


def fit_tree(train: DataFrame, complexity: float = 0.001, min_leaf: int = 7, seed: int = 123) -> PrunedTree:
    """A single classification tree; each split must improve the whole fit by a share of at least ``complexity``.

    The tree is grown down to leaves of ``min_leaf`` rows, whatever the table's
    size, and then pruned.  A pure group must hold about ``complexity`` of the rows
    to count, so each feature is cut at up to 1,024 thresholds.  Variance of a 0/1
    label is half its Gini impurity, so a regressor finds the same splits; MLlib's
    classifier would merge neighbouring leaves with the same majority.
    """
    grown = DecisionTreeRegressor(maxDepth=30, maxBins=1024, minInstancesPerNode=min_leaf, leafCol="_leaf", seed=seed).fit(train)
    counts = grown.transform(train).groupBy("_leaf").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("yes")).collect()
    leaves = {int(r["_leaf"]): (r["n"], int(r["yes"])) for r in counts}
    return PrunedTree(grown, pruned_shares(grown._call_java("rootNode"), leaves, complexity))


def forest(trees: int = 300, mtry: int = 2, min_leaf: int = 2, seed: int = 123) -> Forest:
    """Trees grown down to leaves of ``min_leaf`` rows, whatever the table's size, or 30 levels."""
    return Forest(trees, mtry, min_leaf, seed=seed)


def boosting(trees: int = 300, depth: int = 3, rate: float = 0.05, min_leaf: int = 10, seed: int = 123) -> GBTClassifier:
    """Gradient-boosted trees.  Seven splits per tree (interaction depth 7) fit in depth 3."""
    return GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=rate, minInstancesPerNode=min_leaf,
                         subsamplingRate=0.5, seed=seed, checkpointInterval=10)


def fourier_weights(dim: int, sigma: float, n_features: int = 300, seed: int = 123) -> tuple[np.ndarray, np.ndarray]:
    """Random Fourier weights for the kernel exp(-sigma |x - y|^2): w ~ N(0, 2 sigma), b ~ U[0, 2 pi)."""
    rng = np.random.default_rng(seed)
    return rng.normal(0.0, math.sqrt(2.0 * sigma), size=(dim, n_features)), rng.uniform(0.0, 2 * math.pi, n_features)


class FourierFeatures(Transformer):
    """Maps ``features`` to sqrt(2/D) cos(x W + b), batch by batch with NumPy inside Arrow UDFs."""

    def __init__(self, weights: np.ndarray, offsets: np.ndarray):
        super().__init__()
        self.weights = weights
        self.offsets = offsets

    def _transform(self, df: DataFrame) -> DataFrame:
        w, b = self.weights, self.offsets
        scale = math.sqrt(2.0 / w.shape[1])

        @F.pandas_udf("array<double>")
        def project(xs: pd.Series) -> pd.Series:
            x = np.stack(xs.to_numpy()) if len(xs) else np.zeros((0, w.shape[0]))
            z = scale * np.cos(x @ w + b)
            return pd.Series(list(z))

        arr = vector_to_array(F.col("features"))
        return df.withColumn("features", array_to_vector(project(arr)))


class RbfSvmModel(Model):
    """Fourier features, a linear SVM, and a logistic calibration of its margin."""

    def __init__(self, fourier: FourierFeatures, svm, calibration):
        super().__init__()
        self.fourier, self.svm, self.calibration = fourier, svm, calibration

    def _transform(self, df: DataFrame) -> DataFrame:
        margin = self.svm.transform(self.fourier.transform(df)).withColumn(
            "_m", vector_to_array(F.col("rawPrediction"))[1]
        ).drop("rawPrediction", "prediction")
        staged = margin.withColumnRenamed("features", "_rff").withColumn("features", array_to_vector(F.array("_m")))
        out = self.calibration.transform(staged).drop("features", "_m", "rawPrediction", "prediction")
        return out.withColumnRenamed("_rff", "features")


def fit_rbf_svm(train: DataFrame, dim: int, sigma: float = 0.00390625, cost: float = 26.90869, n_features: int = 300,
                seed: int = 123) -> RbfSvmModel:
    """Radial-kernel SVM approximated by random Fourier features, with Platt-style probabilities."""
    w, b = fourier_weights(dim, sigma, n_features, seed)
    fourier = FourierFeatures(w, b)
    mapped = fourier.transform(train).cache()
    n = mapped.count()
    svm = LinearSVC(regParam=1.0 / (cost * max(n, 1)), maxIter=200).fit(mapped)
    margins = svm.transform(mapped).select(
        "label", array_to_vector(F.array(vector_to_array(F.col("rawPrediction"))[1])).alias("features")
    )
    calibration = LogisticRegression(maxIter=100).fit(margins)
    mapped.unpersist()
    return RbfSvmModel(fourier, svm, calibration)


def stratified_folds(df: DataFrame, key: str, label: str = "label", folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` 0..folds-1: rows of each class dealt round-robin in seeded hash order."""
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    numbered = ordinal_ids(keyed, ["_h", key], "_o", restart_cols=[label], bucket_col="_h")
    return numbered.withColumn("fold", F.pmod(F.col("_o") - 1, F.lit(folds)).cast("int")).drop("_h", "_o")


def cross_validate(df: DataFrame, estimators: dict, folds: int = 5, balance=None, key: str = "key",
                   parallel: int = 8) -> DataFrame:
    """Out-of-fold AUC, sensitivity and specificity (threshold 0.5) per grid point, and the best point by AUC.

    ``estimators`` maps a grid-point name to an unfitted estimator or a
    function ``fit(train_df) -> model``.  ``balance`` optionally rebalances each
    training fold.  Each model's scores are written as it is fitted, ``parallel``
    models at a time.  Returns one row per grid point.
    """
    spark = df.sparkSession
    folder = work_dir(spark, "cross-validation")
    stratified_folds(df, key, "label", folds).write.parquet(f"{folder}/folds")
    staged = spark.read.parquet(f"{folder}/folds").cache()

    tasks = [(name, f) for name in estimators for f in range(folds)]

    def score(number: int) -> None:
        name, f = tasks[number]
        est = estimators[name]
        train = staged.filter(F.col("fold") != f)
        if balance is not None:
            train = balance(train)
        model = est(train) if callable(est) and not hasattr(est, "fit") else est.fit(train)
        held = positive_probability(model.transform(staged.filter(F.col("fold") == f)))
        held.select(F.lit(name).alias("grid_point"), "p_yes", "label").write.parquet(f"{folder}/scores/fit={number}")

    with ThreadPool(parallel) as pool:
        pool.map(score, range(len(tasks)), chunksize=1)
    staged.unpersist()
    scored_all = spark.read.parquet(f"{folder}/scores")
    counts = metrics.confusion_rates(metrics.confusion_counts(scored_all, "p_yes", "label", 0.5, group=["grid_point"]))
    area = metrics.auc(scored_all, "p_yes", "label", group=["grid_point"])
    out = counts.join(area, "grid_point").select("grid_point", "auc", "sensitivity", "specificity")
    out = out.cache()
    best = out.orderBy(F.desc_nulls_last("auc"), F.asc("grid_point")).limit(1).select(F.col("grid_point").alias("_b"))
    result = out.join(F.broadcast(best), F.col("grid_point") == F.col("_b"), "left").withColumn(
        "best", F.col("_b").isNotNull()
    ).drop("_b")
    return result
