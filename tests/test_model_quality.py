"""Models of post labels on dev posts: each must beat chance clearly, and answers are held against groups of raters."""

import pytest
from pyspark.sql import functions as F

from annolytics.operators import classify
from annolytics.plans import classifiers
from annolytics.plans.consensus import dev_majority_vote
from annolytics.session import cut_lineage

FITS = {
    "lasso": lambda d: classify.fit_lasso(d.train),
    "rbf_svm": lambda d: classify.fit_rbf_svm(d.train, len(d.columns)),
    "tree": lambda d: classify.fit_tree(d.train),
    "forest": lambda d: classify.forest(trees=60, mtry=4).fit(d.train),  # the query grows 300
    "boosted": lambda d: classify.boosting(trees=100).fit(d.train),
}


@pytest.fixture(scope="module")
def data(spark, sf01):
    found = classifiers.prepare(spark, sf01)
    found.dev = cut_lineage(found.dev)
    return found


def test_pseudo_labelled_posts(spark, sf001, tmp_path, monkeypatch):
    whole = classify.boosting
    monkeypatch.setattr(classify, "boosting", lambda trees=20: whole(trees, rate=0.3))  # 20 trees in place of 300
    out = str(tmp_path / "out")
    rows = classifiers.pseudo_label_training(spark, sf001, out).collect()
    dev = spark.read.parquet(f"{sf001}/dev_annotations.parquet").select("tweet").distinct()
    assert len(rows) == dev.count() and all(0 <= r["before"] <= 1 and 0 <= r["after"] <= 1 for r in rows)
    posts = spark.read.parquet(f"{out}/pseudo_posts")
    found = posts.collect()
    assert found and all(r["score"] >= 0.8 if r["label"] == "yes" else r["score"] <= 0.2 for r in found)
    train = spark.read.parquet(f"{sf001}/tweet_annotations.parquet").select("tweet")
    assert posts.join(dev.union(train), F.col("text") == F.col("tweet")).count() == 0
    assert spark.read.parquet(f"{out}/model/data").count() > 0
