"""Training, comparing and applying post classifiers.

Training rows are the voted training posts; the minority class is balanced with
SMOTE on unscaled features, then everything is standardised with the training
posts' mean and deviation.  Columns constant over training are dropped from
every split.  Dev posts are scored for evaluation; test posts only by the
final model.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.operators import classify, metrics, prep
from annolytics.operators.demographics import ATTRIBUTES
from annolytics.operators.label_events import agreement_by_group, latest_labels
from annolytics.plans.item_features import AGG_COLUMNS, FeatureSpec, item_features, labelled_posts
from annolytics.session import cut_lineage, work_dir
from annolytics.sources.annotations import raw_split, write_csv

FINAL_THRESHOLD = 0.51


@dataclass
class ModelData:
    train: DataFrame      # balanced, scaled: label, features
    train_posts: DataFrame  # voted training posts, scaled: text, label, features
    dev: DataFrame        # every distinct dev post, scaled: text, features (label where voted)
    test: DataFrame       # every distinct test post, scaled: text, features
    columns: list[str]
    spec: FeatureSpec
    table: DataFrame      # every (split, post), unscaled feature columns
    scaler: dict          # fitted on the voted training posts


def balanced_rows(posts: DataFrame, cols: list[str], scaler: dict, fit_posts: int = 50_000) -> DataFrame:
    """Rows to fit a model on: a sample of about ``fit_posts`` of ``posts`` (text, y, ``cols``), balanced and scaled."""
    sample = posts.filter(prep.seeded_uniform(123, F.col("text")) * posts.count() < fit_posts)
    balanced = prep.smote_sample(sample, "text", cols, "y", k=5, seed=123)
    balanced = balanced.select((F.col("y")).alias("label"), *[F.col("features")[i].alias(c) for i, c in enumerate(cols)])
    balanced = cut_lineage(classify.with_vector(prep.apply_scaler(balanced, scaler, cols), cols).select("label", "features"))
    # Iterative fits run thousands of short jobs: one task per 10,000 rows.
    return balanced.coalesce(1 + balanced.count() // 10_000)


def prepare(spark: SparkSession, data_dir: str, rater_stat_splits=("train",), extra_drop: list[str] = tuple(AGG_COLUMNS),
            fit_posts: int = 50_000) -> ModelData:
    """Feature table, constant-column drop, SMOTE, scaler and vectors for every split.

    Models are fitted on about ``fit_posts`` voted posts at most, drawn by a hash of
    the text; the scaler and all feature statistics use every post.

    By default the rater-statistic panel features are left out: dev raters are
    mostly new, so those features would be filled for training posts only.
    """
    table, spec = item_features(spark, data_dir, rater_stat_splits=rater_stat_splits)
    table = cut_lineage(table)
    train, _ = labelled_posts(spark, data_dir, table)
    train = train.persist()
    cols = [c for c in spec.columns if c not in set(extra_drop)]
    constant = {r["feature"] for r in prep.constant_features(train, cols).collect()}
    cols = [c for c in cols if c not in constant]
    scaler = prep.fit_scaler(train, cols)
    balanced = balanced_rows(train, cols, scaler, fit_posts)
    posts = classify.with_vector(prep.apply_scaler(train, scaler, cols), cols).select("text", F.col("y").alias("label"), "features")
    from annolytics.plans.consensus import dev_majority_vote

    truth = dev_majority_vote(spark, data_dir).select("text", (F.col("final_label") == "yes").cast("int").alias("label"))
    dev = table.filter(F.col("split") == "dev")
    dev = classify.with_vector(prep.apply_scaler(dev, scaler, cols), cols).select("text", "features").join(truth, "text", "left")
    test = table.filter(F.col("split") == "test")
    test = classify.with_vector(prep.apply_scaler(test, scaler, cols), cols).select("text", "features")
    return ModelData(balanced, posts, dev, test, cols, spec, table, scaler)


def _score(model, df: DataFrame) -> DataFrame:
    return classify.positive_probability(model.transform(df)).select("text", F.col("p_yes").alias("probability"))


def lasso_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso logistic regression, probability of yes for every distinct dev post."""
    d = prepare(spark, data_dir)
    return _score(classify.fit_lasso(d.train), d.dev)


def rbf_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radial-kernel SVM (random Fourier features) with calibrated probabilities on dev posts."""
    d = prepare(spark, data_dir)
    return _score(classify.fit_rbf_svm(d.train, len(d.columns)), d.dev)


def decision_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single classification tree, leaf shares as probabilities on dev posts."""
    d = prepare(spark, data_dir)
    return _score(classify.fit_tree(d.train), d.dev)


def tuned_forest(train: DataFrame, mtry_grid=range(1, 9), trees: int = 300, folds: int = 5):
    """Pick features-per-split by cross-validated AUC, then refit the forest on all rows."""
    keyed = train.withColumn("key", F.monotonically_increasing_id())
    keyed = cut_lineage(keyed)
    grid = {f"mtry={m}": classify.forest(trees, m) for m in mtry_grid}
    cv = classify.cross_validate(keyed, grid, folds=folds)
    best = cv.filter(F.col("best")).select("grid_point").first()["grid_point"]
    return classify.forest(trees, int(best.split("=")[1])).fit(train), cv


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 300 trees with features per split tuned by 5-fold CV, scored on dev posts."""
    d = prepare(spark, data_dir)
    model, _ = tuned_forest(d.train)
    return _score(model, d.dev)


def boosted_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (300 trees, depth for 7 splits, rate 0.05, 10 rows per leaf) on dev posts."""
    d = prepare(spark, data_dir)
    return _score(classify.boosting().fit(d.train), d.dev)


def cv_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified CV of the lasso over a penalty grid: AUC, sensitivity, specificity, best point."""
    d = prepare(spark, data_dir)
    posts = d.train_posts.withColumnRenamed("text", "key")
    grid = {f"reg={r:g}": (lambda r: (lambda tr: classify.fit_lasso(tr, reg=r)))(r)
            for r in (0.0001, 0.000464159, 0.002154435, 0.01, 0.0464159, 0.215443)}
    return classify.cross_validate(posts, grid, folds=5)


def model_feature_importance(spark: SparkSession, data_dir: str, trees: int = 300) -> DataFrame:
    """Forest and boosted-tree importances of every model feature beside its correlation with the label.

    The forest has ``trees`` trees with the square root of the feature count
    tried per split; the boosted model is the final family with ``trees``
    rounds.  Importances are MLlib's impurity importances, each model's
    summing to 1.  ``correlation`` and ``correlation_rank`` are the Pearson r
    with the majority label over the voted training posts (standardising does
    not change r), ranked by magnitude.  One row per feature kept for
    modelling.
    """
    from pyspark.ml.functions import vector_to_array

    from annolytics.operators import prep as prep_ops

    d = prepare(spark, data_dir)
    mtry = max(1, int(len(d.columns) ** 0.5))
    forest_model = classify.forest(trees, mtry).fit(d.train)
    boosted_model = classify.boosting(trees=trees).fit(d.train)
    fi = forest_model.featureImportances.toArray().tolist()
    bi = boosted_model.featureImportances.toArray().tolist()
    rows = [(c, float(fi[i]), float(bi[i])) for i, c in enumerate(d.columns)]
    imp = spark.createDataFrame(rows, "feature string, forest_importance double, boosted_importance double")
    arr = vector_to_array(F.col("features"))
    posts = d.train_posts.select(F.col("label").alias("y"), *[arr[i].alias(c) for i, c in enumerate(d.columns)])
    corr = prep_ops.feature_correlation(posts, d.columns, "y").select(
        "feature", F.col("r").alias("correlation"), F.col("rank").alias("correlation_rank"))
    return imp.join(corr, "feature", "left").select(
        "feature", "forest_importance", "boosted_importance", "correlation", "correlation_rank")


def _evaluate(scored: DataFrame, model_name: str, threshold: float = 0.5) -> DataFrame:
    labelled = scored.filter(F.col("label").isNotNull()).withColumn("model", F.lit(model_name))
    counts = metrics.confusion_rates(metrics.macro_columns(
        metrics.confusion_counts(labelled, "probability", "label", threshold, group=["model"])))
    area = metrics.auc(labelled, "probability", "label", group=["model"])
    return counts.join(area, "model").select(
        "model", "accuracy", F.col("precision_macro").alias("precision"), F.col("recall_macro").alias("recall"),
        F.col("f1_macro").alias("f1"), "auc",
    )


def post_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all five classifiers, compare them on dev posts and tune the boosted model's threshold.

    One row per model with dev accuracy, macro precision / recall / F1 and AUC
    at 0.5; the boosted row also carries the dev-tuned threshold.
    """
    d = prepare(spark, data_dir)
    dev = cut_lineage(d.dev)
    fits = {
        "lasso": lambda: classify.fit_lasso(d.train),
        "rbf_svm": lambda: classify.fit_rbf_svm(d.train, len(d.columns)),
        "tree": lambda: classify.fit_tree(d.train),
        "forest": lambda: tuned_forest(d.train)[0],
        "boosted": lambda: classify.boosting().fit(d.train),
    }
    # The fits are many short jobs, which wait for the driver more than for executors.
    with ThreadPool(len(fits)) as pool:
        models = dict(zip(fits, pool.map(lambda fit: fit(), fits.values(), chunksize=1)))
    out = None
    scored_boost = None
    for name, model in models.items():
        scored = cut_lineage(_score(model, dev).join(dev.select("text", "label"), "text"))
        if name == "boosted":
            scored_boost = scored
        row = _evaluate(scored, name)
        out = row if out is None else out.unionByName(row)
    sweep = metrics.threshold_sweep(scored_boost.filter(F.col("label").isNotNull()), "probability", "label")
    best = sweep.filter(F.col("best")).select(F.lit("boosted").alias("model"), F.col("threshold").alias("tuned_threshold"))
    return out.join(best, "model", "left")


def score_unlabeled(spark: SparkSession, data_dir: str, out_path: str | None = None,
                    threshold: float = FINAL_THRESHOLD) -> DataFrame:
    """Score every test annotation row with the final boosted model and label it YES or NO.

    Features, scaler and model are fitted on training data; panel statistics
    also use dev labels.  Rows with equal text get equal scores.  The predictions
    are written as a headered CSV folder to ``out_path``, by default a new folder
    in the shared one.
    """
    d = prepare(spark, data_dir, rater_stat_splits=("train", "dev"), extra_drop=())
    model = classify.boosting().fit(d.train)
    scores = _score(model, d.test).withColumnRenamed("probability", "score")
    rows = raw_split(spark, data_dir, "test").select("row_id", F.col("item_id").alias("id_exist"),
                                                      F.col("annotator_id").alias("annotator"), "text")
    out = rows.join(scores, "text", "left").select(
        "row_id", "id_exist", "annotator",
        F.coalesce(F.col("score"), F.raise_error(F.lit("a test post has no score")).cast("double")).alias("score"),
    )
    out = cut_lineage(out.withColumn("label", F.when(F.col("score") >= threshold, "YES").otherwise("NO")))
    write_csv(out, out_path or work_dir(spark, "predictions"))
    return out


def unlabeled_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """YES / NO predictions for every unlabelled test annotation row."""
    return score_unlabeled(spark, data_dir)


def pseudo_label_training(spark: SparkSession, data_dir: str, out_dir: str | None = None, sure_yes: float = 0.8,
                          sure_no: float = 0.2) -> DataFrame:
    """Train the boosted model again with the unlabelled posts it is sure of; dev scores before and after.

    A test post scoring at least ``sure_yes`` counts as yes, at most ``sure_no`` as no.
    Posts whose text also occurs in training or dev are left out.  Writes the new posts
    with score and label to ``pseudo_posts`` and the second model to ``model`` in
    ``out_dir``, by default a new folder in the shared one.
    """
    out_dir = out_dir or work_dir(spark, "pseudo-labels")
    d = prepare(spark, data_dir)
    first = classify.boosting().fit(d.train)
    known = d.table.filter(F.col("split") != "test").select("text")
    sure = (_score(first, d.test).withColumnRenamed("probability", "score")
            .filter((F.col("score") >= sure_yes) | (F.col("score") <= sure_no)).join(known, "text", "left_anti"))
    sure.withColumn("label", F.when(F.col("score") >= sure_yes, "yes").otherwise("no")).write.parquet(f"{out_dir}/pseudo_posts")
    added = spark.read.parquet(f"{out_dir}/pseudo_posts").select("text", (F.col("label") == "yes").cast("int").alias("y"))
    voted = d.train_posts.select("text", F.col("label").alias("y"))
    features = d.table.select("split", "text", *d.columns)
    posts = (features.filter(F.col("split") == "train").join(voted, "text")
             .unionByName(features.filter(F.col("split") == "test").join(added, "text")))
    second = classify.boosting().fit(balanced_rows(posts, d.columns, d.scaler))
    second.save(f"{out_dir}/model")
    return _score(first, d.dev).withColumnRenamed("probability", "before").join(
        _score(second, d.dev).withColumnRenamed("probability", "after"), "text")


def model_bias_by_group(spark: SparkSession, data_dir: str, threshold: float = FINAL_THRESHOLD) -> DataFrame:
    """Whose judgement the boosted model follows: its agreement and errors against each demographic group's dev votes."""
    answers = boosted_tree_classifier(spark, data_dir).select("text", (F.col("probability") >= threshold).alias("model_yes"))
    votes = latest_labels(raw_split(spark, data_dir, "dev"), ["item_id", "annotator_id"], ["text", *ATTRIBUTES])
    return agreement_by_group(votes.join(answers, "text"), "model_yes")


# Panel features tried one at a time on top of the text-only baseline.
ABLATION_CANDIDATES = ["prop_age_18_22", "prop_doctorate", "prop_algeria", "middle_eastern", "agg_mean_label",
                       "agg_label_variance", "agg_label_entropy"]


def feature_ablation(spark: SparkSession, data_dir: str, trees: int = 300, parallel: int = 4) -> DataFrame:
    """Dev AUC, binary F1 and macro metrics at 0.5 of the boosted model on the text baseline plus one panel feature.

    The table is balanced and scaled once with all features, so that every
    feature set trains on the same posts, real and synthetic.  Rater statistics
    come from both labelled splits: most dev raters have no training labels.
    A candidate that is constant over training gives the baseline's figures.
    """
    d = prepare(spark, data_dir, rater_stat_splits=("train", "dev"), extra_drop=())
    dev = cut_lineage(d.dev.filter(F.col("label").isNotNull()))
    base = [i for i, c in enumerate(d.columns) if c not in set(ABLATION_CANDIDATES)]
    folder = work_dir(spark, "ablation")

    def score(name: str) -> None:
        kept = VectorSlicer(inputCol="all", outputCol="features",
                            indices=base + [i for i, c in enumerate(d.columns) if c == name])
        model = classify.boosting(trees=trees).fit(kept.transform(d.train.withColumnRenamed("features", "all")))
        scored = classify.positive_probability(model.transform(kept.transform(dev.withColumnRenamed("features", "all"))))
        scored.select("text", F.col("p_yes").alias("probability"), "label").write.parquet(f"{folder}/feature_set={name}")

    with ThreadPool(parallel) as pool:
        pool.map(score, ["baseline", *ABLATION_CANDIDATES], chunksize=1)
    scored = spark.read.parquet(folder)
    m = metrics.macro_columns(metrics.confusion_counts(scored, "probability", "label", 0.5, group=["feature_set"]))
    return m.join(metrics.auc(scored, "probability", "label", group=["feature_set"]), "feature_set").select(
        "feature_set", "auc", F.col("f1_yes").alias("f1_binary"), "precision_macro", "recall_macro", "f1_macro", "f1_of_macros")
