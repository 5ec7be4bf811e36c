"""Nearest raters against plain Python, with unknown codes and equal distances.  The raters are made up."""

import math
import random

import pytest

from annolytics.operators import raters as rt


def brute(raters, k):
    out = {}
    for name, _, *codes, _ in raters:
        order = []
        for _, position, *other, rate in raters:
            pairs = [(a, b) for a, b in zip(codes, other) if a is not None and b is not None]
            square = sum((a - b) ** 2 for a, b in pairs)
            # Sixtieths keep 5 / 5 and 4 / 4 equal.
            order.append((60 * square // len(pairs) if pairs else math.inf, position, rate))
        order.sort(key=lambda r: r[:2])
        rates = [r[2] for r in order[1:k + 1] if r[2] is not None]
        known = [math.sqrt(r[0] * 5 / 60) for r in order if r[0] < math.inf]
        out[name] = (sum(rates) / len(rates) if rates else None, 1 / (1 + sum(known) / len(known)) if known else None)
    return out


@pytest.mark.parametrize("block", [50_000, 10])
def test_neighbours_equal_brute_force(spark, block):
    rng, raters = random.Random(3), []
    for i in range(150):
        codes = [rng.choice([None, 1, 2]), rng.randint(1, 3), rng.choice([None, 1, 2, 3]), rng.randint(1, 2), rng.choice([None, 1, 2, 5])]
        raters.append((f"r{i}", i * 7 % 150, *codes, None if None in codes else rng.random()))
    raters.append(("unknown", 150, None, None, None, None, None, None))
    schema = "annotator_id string, position long, " + ", ".join(f"{c} int" for c in rt.CODE_COLUMNS) + ", predicted_sexist_rate double"
    got = rt.knn_bias(spark.createDataFrame(raters, schema), block=block)
    want = brute(raters, 4)
    rows = {r["annotator_id"]: r for r in got.collect()}
    assert set(rows) == set(want)
    for name, (bias, confidence) in want.items():
        assert rows[name]["demographic_knn_bias"] == (None if bias is None else pytest.approx(bias)), name
        assert rows[name]["bias_confidence"] == (None if confidence is None else pytest.approx(confidence)), name
    assert "CartesianProduct" not in got._jdf.queryExecution().toString() and "NestedLoop" not in got._jdf.queryExecution().toString()
