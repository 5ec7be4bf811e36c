"""Label rules against counting every item set of every transaction.  The transactions are made up."""

import collections
import itertools
import random

import pytest

from annolytics.operators import rules


def brute(transactions, support, confidence):
    n, sets, labels = len(transactions), collections.Counter(), collections.Counter()
    for _, items in transactions:
        label = next(i for i in items if i.startswith("Label="))
        labels[label] += 1
        others = sorted(i for i in items if i != label)
        for size in range(4):
            for lhs in itertools.combinations(others, size):
                sets[lhs, None] += 1
                sets[lhs, label] += 1
    return {(lhs, label): (c, c / n, c / sets[lhs, None], c / sets[lhs, None] / (labels[label] / n)) for (lhs, label), c in sets.items()
            if label and c / n >= support and c / sets[lhs, None] >= confidence}


@pytest.mark.parametrize("matrix", [4_000_000, 100])
def test_rules_equal_brute_force(spark, monkeypatch, matrix):
    monkeypatch.setattr(rules, "MATRIX", matrix)
    rng = random.Random(2)
    words = ["a", "B", "é", "Gender=F", "🙂", "zz", "b", "rare1", "rare2"]
    transactions = []
    for i in range(300):
        items = {w for w in words if rng.random() < (0.02 if w.startswith("rare") else 0.4)}
        transactions.append((i, sorted(items) + [f"Label={'YES' if rng.random() < 0.3 + 0.4 * ('B' in items) else 'NO'}"]))
    transactions += transactions[:20]  # delivered twice
    got = rules.mine_label_rules(spark.createDataFrame(transactions, "row_id long, items array<string>"), 0.05, 0.6)
    rows = {(tuple(r["lhs"]), r["rhs"]): tuple(r)[2:] for r in got.collect()}
    want = brute(transactions, 0.05, 0.6)
    assert set(rows) == set(want) and any(len(lhs) == 3 for lhs, _ in rows)
    for key, values in want.items():
        assert rows[key] == pytest.approx(values)


def test_no_transactions(spark):
    assert rules.mine_label_rules(spark.createDataFrame([], "row_id long, items array<string>")).collect() == []
