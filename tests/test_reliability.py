"""Rater reliability against plain numpy, over made-up votes and over the training table."""

import glob
import math
import os
import random

import numpy as np
import pytest

from annolytics.operators import reliability


def brute(votes, rounds=20):
    """p of each post, (sensitivity, specificity) of each rater, and the last prior; by plain products."""
    items, raters = sorted({v[0] for v in votes}), sorted({v[1] for v in votes})
    p = {i: np.mean([v[2] == "yes" for v in votes if v[0] == i]) for i in items}
    by_rater = {r: [v for v in votes if v[1] == r] for r in raters}
    by_item = {i: [v for v in votes if v[0] == i] for i in items}
    for _ in range(rounds):
        prior, rates = np.mean(list(p.values())), {}
        for r, mine in by_rater.items():
            rates[r] = ((1 + sum(p[i] for i, _, y in mine if y == "yes")) / (2 + sum(p[i] for i, _, _ in mine)),
                        (1 + sum(1 - p[i] for i, _, y in mine if y == "no")) / (2 + sum(1 - p[i] for i, _, _ in mine)))
        p = {i: post(by_item[i], rates, prior) for i in items}
    return p, rates, prior


def post(votes, rates, prior):
    a = prior * math.prod(rates[r][0] if y == "yes" else 1 - rates[r][0] for _, r, y in votes)
    b = (1 - prior) * math.prod(1 - rates[r][1] if y == "yes" else rates[r][1] for _, r, y in votes)
    return a / (a + b)


def some_votes():
    rng, votes = random.Random(4), []
    for i in range(60):
        truth = rng.random() < 0.4
        for r in rng.sample(range(12), rng.choice([1, 2, 5, 6])):
            right = rng.random() < 0.55 + r / 28
            votes.append((i, f"r{r}", "yes" if truth == right else "no"))
    return votes


def test_rounds_equal_numpy(spark):
    votes = some_votes()
    found = reliability.estimate_reliability(spark.createDataFrame(votes, "item_id long, annotator_id string, label string"))
    p, rates, prior = brute(votes)
    assert found.prior == pytest.approx(prior, abs=1e-12)
    assert {r["item_id"]: r["p_yes"] for r in found.posts.collect()} == pytest.approx(p, abs=1e-9)
    for r in found.raters.collect():
        assert (r["sensitivity"], r["specificity"]) == pytest.approx(rates[r["annotator_id"]], abs=1e-9)


def test_votes_do_not_support_themselves(spark):
    votes = some_votes()
    found = reliability.estimate_reliability(spark.createDataFrame(votes, "item_id long, annotator_id string, label string"))
    _, rates, prior = brute(votes)
    want = {}
    for vote in votes:
        others = post([v for v in votes if v[0] == vote[0] and v != vote], rates, prior)
        if others <= 0.3 if vote[2] == "yes" else others >= 0.7:
            want[vote[:2]] = others
    got = {(r["item_id"], r["annotator_id"]): r["p_others"] for r in reliability.contradicted_votes(found, 0.3).collect()}
    assert got == pytest.approx(want, abs=1e-9) and want


@pytest.mark.parametrize("labels", [["yes", "yes"], ["no", "no"], []])
def test_unanimous_and_empty_tables(spark, labels):
    votes = spark.createDataFrame([(i, "r", label) for i, label in enumerate(labels)], "item_id long, annotator_id string, label string")
    found = reliability.estimate_reliability(votes, rounds=3)
    assert [r["p_yes"] for r in found.posts.collect()] == [float(label == "yes") for label in labels]
    assert reliability.contradicted_votes(found).collect() == []
