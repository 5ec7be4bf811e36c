"""Spans of secrets and of personal data against the plain patterns, and in time on very long texts.

All credentials, addresses and numbers here are made up for the tests.
"""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from annolytics.llm import personal, secrets

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def base_secrets(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16])


def base_personal(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1])) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_base_spans_equal_the_patterns(spark):
    rng = random.Random(7)
    parts = ["token", "API_KEY", "secret", "'", '"', " ", ": ", "=", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é🙂", "x/y",
             "@", ".", "a.b", "mail", "1", "10.", "255", "300", "+", "+49 ", "4111 1111 1111 1111", "-", "(0)", "7713", "_", "%"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 400))) for _ in range(300)]
    for text in texts:
        assert personal.pattern_spans(text) == base_personal(text), text
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    for r in rows.select("id", secrets.candidate_spans(F.col("text")).alias("spans")).collect():
        assert [(s["start"], s["kind"], s["end"]) for s in r["spans"] if s["kind"] < 3] == base_secrets(texts[r["id"]])
        assert all(texts[r["id"]][s["start"]:s["end"]].endswith(s["value"]) for s in r["spans"])


@pytest.mark.parametrize("text", ["7" * 1_000_000, "a" * 1_000_000 + "@", "1.2.3 " * 170_000, "a@" * 500_000, "a1@b.cd " * 60_000], ids=len)
def test_long_texts_take_linear_time(text):
    began = time.process_time()
    personal.pattern_spans(text)
    assert time.process_time() - began < 2


def test_many_secrets_in_one_text(spark):
    hashes = [f"{i:032x}" for i in range(20_000)]
    text = " ".join(hashes)
    docs = spark.createDataFrame([(text, "a/b"), ("nothing", "a/b")], "text string, source string")
    began = time.time()
    left = [r["text"] for r in secrets.redact(docs).collect()]
    assert time.time() - began < 30
    assert sorted(left) == sorted([" ".join(["<secret>"] * 20_000), "nothing"])


def test_overlapping_secrets_and_further_owners(spark):
    key = "0123456789abcdef" * 2
    rows = [(f"é token={key}/x.{key} end {key}.", "a/1"), ("password = shared-example-1", "a/1")]
    docs = spark.createDataFrame(rows, "text string, source string")
    copies = spark.createDataFrame([(rows[1][0], f"owner{i}/x") for i in range(4)], "text string, source string")
    assert [r["text"] for r in secrets.redact(docs).orderBy(F.desc("text")).collect()] == ["é <secret> end <secret>.", "<secret>"]
    assert rows[1][0] in [r["text"] for r in secrets.redact(docs, owners_from=copies).collect()]
