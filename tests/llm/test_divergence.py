"""The comparison of sources against plain Python, on made-up texts."""

import collections
import random
import re

import pyarrow as pa
import pytest

from annolytics.llm import divergence as div

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute(rows, least, top=10):
    rows = [tuple(v or "" for v in row) for row in rows]
    found = [(lang, source, [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]) for lang, source, text in rows]
    out = []
    for lang in {r[0] for r in rows}:
        often = collections.Counter(t for a, _, terms in found if a == lang for t in set(terms))
        kept = {t for t, n in often.items() if n >= least}
        counts = {s: collections.Counter() for a, s, _ in found if a == lang}
        for a, source, terms in found:
            if a == lang:
                counts[source].update(t for t in terms if t in kept)

        def shares(count):
            total = sum(count.values()) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}

        whole = shares(sum(counts.values(), collections.Counter()))
        p = {s: shares(c) for s, c in counts.items()}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in p:
            pairs = [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in p if o != s]
            terms = [(f(p[s][t], whole[t]), t) for t in kept if counts[s][t] and p[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(items[:most])]
    return sorted(out)


@pytest.mark.parametrize("shard, broadcast, dense, block", [(1 << 13, 1 << 26, 1 << 26, 64), (7, 500, 100, 2)])
def test_equals_brute_force(spark, monkeypatch, shard, broadcast, dense, block):
    for name, value in (("SHARD", shard), ("BROADCAST", broadcast), ("DENSE", dense), ("BLOCK", block), ("SLICE", 2000)):
        monkeypatch.setattr(div, name, value)
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdéßЖ中🙂") for _ in range(rng.randint(1, 4))) for _ in range(150)]
    rows = [(rng.choice(["en", "xx", None]), rng.choice(["a", "b/c", None, "d", "é"]),
             "".join(rng.choice(words).title() + rng.choice(" .,-3\n[`{") for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "null text", None), ("rare", "a", "one two"), ("rare", "b", None), ("alone", "a", "x"), ("en", "a", rows[0][2])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, part int")
    got = div.audit_sources(docs, least_documents=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, 4)


def test_terms_with_equal_hashes(monkeypatch):
    monkeypatch.setattr(div, "hashes", lambda terms: div.np.array([len(t) for t in terms.to_pylist()], div.np.uint64))
    terms = pa.array([b"a", b"b", b"cc", b"ddd", b"eee"], pa.large_binary())
    table = div.TermHash(*div.build_hash(terms))
    asked = pa.array([b"a", b"b", b"cc", b"ddd", b"eee", b"f", b"gg", b"hhhhh"], pa.large_binary())
    slots = table.find(asked, div.hashes(asked)).tolist()
    assert sorted(slots[:5]) == [0, 1, 2, 3, 4] and slots[5:] == [-1] * 3
    assert [table.terms[s].as_py() for s in slots[:5]] == terms.to_pylist()


def test_no_documents(spark):
    assert div.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
