"""Repair of conversations against an exhaustive search.  All turns are made up, and damaged on purpose, for the tests."""

import hashlib
import random

import pytest

from annolytics.llm import conversations as conv


def brute(marks):
    """Least (cost, edits) over all repairs, by trying every edit at every turn."""
    turns = [marks[i:i + 2] for i in range(0, len(marks), 2)]
    found = {0: {"": (0, "")}}
    for i in range(len(turns) + 1):
        here = dict(found.get(i, {}))
        for _ in range(3):  # more than two inserted turns in a row never pay
            for state, (cost, edits) in list(here.items()):
                to = "a" if state == "u" else "u"
                here[to] = min(here.get(to, (9 ** 9, "")), (cost + 2, edits + "I"))
        if i == len(turns):
            return min(here[s] for s in ("", "a") if s in here)
        after = found.setdefault(i + 1, {})
        role, fault = turns[i]
        for state, (cost, edits) in here.items():
            to, cut = ("a" if state == "u" else "u"), fault == "t"
            steps = [(state, 3, "D")]
            if fault not in "bd":
                steps.append((to, 2 + cut, "R"))
                if role == to or role == "s" and state == "":
                    steps.append((role, cut, "K"))
            for target, more, letter in steps:
                after[target] = min(after.get(target, (9 ** 9, "")), (cost + more, edits + letter))


@pytest.mark.parametrize("window", [1, 3, 256])
def test_plans_equal_an_exhaustive_search(monkeypatch, window):
    monkeypatch.setattr(conv, "WINDOW", window)
    rng = random.Random(8)
    for _ in range(600):
        marks = "".join(rng.choice("suuaaat") + rng.choice("----bdt") for _ in range(rng.randint(1, 11)))
        assert conv.repair_plan(marks) == brute(marks), marks


def test_long_conversation():
    marks = "".join(random.Random(2).choice(["u-", "a-", "ut", "ab"]) for _ in range(2000))
    assert conv.repair_plan(marks) == brute(marks)


def test_repaired_turns_and_report(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi.", "x"), (1, 2, "assistant", "Hello!", "x"),
        (2, 5, "user", "One.", "x"), (2, 5, "user", "One.", "x"), (2, 7, "user", "cut of", "x"), (2, 8, "assistant", " \n", "x"),
        (3, None, None, None, "x"), (None, 1, "tool", "Yes?", "x"), (None, None, "user", "First.", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    got = {}
    for r in sorted(conv.repair_conversations(turns).collect(), key=lambda r: (r["conv_id"] or 0, r["position"])):
        got.setdefault(r["conv_id"], []).append((r["role"], r["text"], r["edit"]))
    assert got == {
        1: [("system", "Be kind.", "K"), ("user", "Hi.", "K"), ("assistant", "Hello!", "K")],
        2: [("user", "One.", "K"), ("assistant", "cut of", "R")],
        None: [("user", "First.", "K"), ("assistant", "Yes?", "R")]}
    report = {r["conv_id"]: r for r in conv.repair_report(turns).collect()}
    assert tuple(report[2])[1:8] == (1, 1, 1, 1, 2, 9, "KDRD")
    assert tuple(report[3])[1:8] == (0, 1, 0, 0, 0, 3, "D")
    assert report[None]["gaps"] == 0 and report[None]["audit"] == "KR"
    for key, turns_left in got.items():
        text = "\n".join(f"{role}:{text}" for role, text, _ in turns_left)
        assert report[key]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert report[3]["repaired_sha256"] == hashlib.sha256().hexdigest()


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conv.repair_report(none).collect() == conv.repair_conversations(none).collect() == []
