"""Rater tendencies against a dense Newton method over all numbers at once."""

import random

import numpy as np
import pytest

from annolytics.operators import tendency
from annolytics.session import cut_lineage

SCHEMA = "item_id long, annotator_id string, label string"


def dense(votes):
    """Each rater's (log odds, information)."""
    posts, raters = sorted({v[0] for v in votes}), sorted({v[1] for v in votes})
    x = np.zeros((len(votes), 1 + len(posts) + len(raters)))
    x[:, 0] = 1
    for row, (i, r, _) in zip(x, votes):
        row[1 + posts.index(i)] = row[1 + len(posts) + raters.index(r)] = 1
    y, b = np.array([v[2] == "yes" for v in votes], float), np.zeros(x.shape[1])
    for _ in range(50):
        c = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve((x.T * (c * (1 - c))) @ x + np.eye(len(b)), x.T @ (y - c) - b)
    information = x.T @ (c * (1 - c))
    return {r: (b[-len(raters) + k], information[-len(raters) + k]) for k, r in enumerate(raters)}


def some_votes():
    """One rater sees every post and one post has every rater; two groups of raters share few posts."""
    rng, votes = random.Random(6), []
    for i in range(60):
        group = range(1, 8) if i % 2 else range(8, 15)
        for r in [0, *(range(1, 15) if i == 0 else rng.sample(group, 4))]:
            votes.append((i, f"r{r}", "yes" if rng.random() < (0.95 if r == 3 else 0.05 if r == 9 else 0.3 + i % 3 * 0.2) else "no"))
    return votes


def test_equals_dense_newton(spark):
    votes = some_votes()
    rows = {r["annotator_id"]: r for r in tendency.rater_tendency(spark.createDataFrame(votes, SCHEMA)).collect()}
    want = dense(votes)
    assert {k: r["yes_odds"] for k, r in rows.items()} == pytest.approx({k: np.exp(s) for k, (s, _) in want.items()}, rel=1e-6)
    for k, (s, information) in want.items():
        z = s * np.sqrt(1 + information)
        assert rows[k]["tendency"] == ("over" if z > 1.96 else "under" if z < -1.96 else "typical")
        mine = [v[2] == "yes" for v in votes if v[1] == k]
        assert (rows[k]["votes"], rows[k]["yes_share"]) == (len(mine), pytest.approx(np.mean(mine)))
    assert (rows["r3"]["tendency"], rows["r9"]["tendency"]) == ("over", "under")


def test_no_votes(spark):
    assert tendency.rater_tendency(spark.createDataFrame([], SCHEMA)).collect() == []


def test_votes_stay_with_their_post(spark):
    votes = spark.createDataFrame([(1, "r1", 1.0), (1, "r2", 0.0), (2, "r1", 1.0)], "item_id long, annotator_id string, yes double")
    raters = spark.createDataFrame([("r1", 0.0), ("r2", 0.0)], "annotator_id string, s double")
    posts = spark.createDataFrame([(1, 0.0), (2, 0.0)], "item_id long, a double")
    found = tendency.vote_sums(cut_lineage(votes.repartition(4, "item_id")), "item_id", raters, posts, 0.0)
    assert {r["item_id"]: (r["g"], r["w"]) for r in found.collect()} == {1: (0.0, 0.5), 2: (0.5, 0.25)}
    assert "Exchange hashpartitioning(annotator_id" not in found._jdf.queryExecution().executedPlan().toString()
