"""Checks of the keyword list and the feature importance table against brute force and their own invariants."""

import pytest
from pyspark.sql import functions as F

from annolytics.plans import classifiers, corpus, item_features


def test_keyword_terms_are_the_top_significant_keyness_terms(spark, sf001):
    got = [(r["rank"], r["term"], r["chi2"]) for r in item_features.keyword_terms(spark, sf001, k=30).collect()]
    table = corpus.term_keyness(spark, sf001).filter(F.col("significant")).select("term", "chi2").collect()
    want = sorted(((abs(r["chi2"]), r["term"], r["chi2"]) for r in table), key=lambda t: (-t[0], t[1]))[:30]
    assert sorted(got) == [(i + 1, t, c) for i, (_, t, c) in enumerate(want)]


def test_model_feature_importance_invariants(spark, sf001):
    out = classifiers.model_feature_importance(spark, sf001, trees=10).collect()
    features = [r["feature"] for r in out]
    assert len(features) == len(set(features)) > 0
    for col in ("forest_importance", "boosted_importance"):
        total = sum(r[col] for r in out)
        assert total == pytest.approx(1.0) or total == 0.0
        assert all(r[col] >= 0 for r in out)
    assert sorted(r["correlation_rank"] for r in out) == list(range(1, len(out) + 1))
    assert all(-1.0 - 1e-9 <= r["correlation"] <= 1.0 + 1e-9 for r in out)
