"""The text jobs against brute force, exact round trips and held-out accuracy, on small tables with odd rows.

All texts, numbers and credentials here are made up for the tests.
"""

import collections
import hashlib
import io
import os
import random
import re
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from annolytics.llm import bpe, exact, language, near, packing, personal, quality, repeats, secrets, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiounrstlm") for _ in range(rng.randint(2, 8))) for _ in range(words)) + "."


LONG = prose(1, 300)
CHANGED = LONG.replace(LONG.split()[50], "other", 1)
TEXTS = [LONG, LONG, CHANGED, None, "", " \n ", "one two", "one two", "One TWO", prose(2, 120), prose(2, 120) + " " + prose(3, 90),
         "ab " * 400, "é" * 900, prose(4, 60) + "\n" + prose(4, 60)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null and repeated ids, null sources, and columns whose names the jobs also use."""
    rows = [(i, t, "s/x" if i % 2 else None, "kept", 1) for i, t in enumerate(TEXTS)]
    rows += [(None, LONG, "s", "x", 2), (3, "one two", "s", "x", 2), (3, "one two", "s", "x", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, spans int").cache()


def test_quality_measures(docs):
    def want(text):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    rows = quality.clean_lines(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == want(r["text"])
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
    assert any(r["kept"] for r in rows)


def test_quality_removes_failing_lines_only(spark):
    good = "This line is a sentence of some length that ends well, as prose does."
    text = f"{good}\nHome | About | Contact | Help\nAnother one follows it and goes on to its own end."
    row = quality.clean_lines(spark.createDataFrame([(text,)], "text string")).first()
    assert row["kept"] and row["cleaned"].count("\n") == 1 and "Home" not in row["cleaned"]


def test_exact_copies(docs):
    for digest in (exact.sha256, lambda t: F.unhex(F.lpad(F.hex(F.char_length(t) % 7), 2, "0"))):  # the second collides
        rows = exact.mark_copies(docs, digest=digest).collect()
        groups = collections.defaultdict(list)
        for r in docs.collect():
            groups[r["text"] or ""].append(r["doc_id"])
        assert len(rows) == docs.count() and sum(r["kept"] for r in rows) == len(groups)
        for r in rows:
            ids = groups[r["text"] or ""]
            assert (r["keep_id"], r["group_size"]) == (max(i for i in ids if i is not None), len(ids))


def test_near_copies_equal_brute_force(spark):
    base, rng = prose(9, 200).split(), random.Random(3)
    texts = list(TEXTS)
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 14)):
            copy[rng.randrange(200)] = f"w{rng.random()}"
        texts.append(" ".join(copy))

    def shingles(text):
        w = WORD.findall((text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = near.mark_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_null_id_links_two_texts(spark):
    words = prose(12, 200).split()
    left, right = ["new"] * 24 + words[24:], words[:-24] + ["end"] * 24
    rows = [(1, " ".join(left)), (None, " ".join(words)), (2, " ".join(right))]
    alone = near.mark_near_copies(spark.createDataFrame([rows[0], rows[2]], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in alone} == {1: 1, 2: 2}
    found = near.mark_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, None: 1, 2: 1}


def test_one_near_copy_stays(docs):
    left = near.drop_near_copies(docs)
    assert left.columns == docs.columns
    texts = [r["text"] for r in left.collect()]
    assert len([t for t in texts if t in (LONG, CHANGED)]) == 1 and sum(not (t or "").strip() for t in texts) == 3


@pytest.mark.parametrize("crowd", [2000, 1])
def test_repeated_strings_equal_brute_force(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    raw = [(r["text"] or "").encode() for r in docs.collect()]
    often = collections.Counter(t[i:i + 400] for t in raw for i in range(len(t) - 399))

    def want(t):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if often[t[i:i + 400]] > 1:
                gone[i:i + 400] = True
        return int(gone.sum()), int(np.count_nonzero(np.diff(np.concatenate([[0], gone])) == 1)), np.frombuffer(t, np.uint8)[~gone].tobytes()

    for r in repeats.remove_repeats(docs).collect():
        t = (r["text"] or "").encode()
        kept = bytes(r["kept_bytes"]) if r["kept_bytes"] is not None else t
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], kept) == (len(t), *want(t))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_equals_the_tokenizers_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ours, theirs, rng = bpe.Codec(path), Tokenizer.from_file(path), random.Random(4)
    letters = "abcdeXYZ \n\t  'sé́ΣσİÅ.,!?#1234567890\x1c\x85\xa0中🙂\x00ÿ"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    texts += [t or "" for t in TEXTS] + ["<|endoftext|> a", "x" * 5000, "".join(rng.choice("etaoin") for _ in range(9000)), " " * 700]
    for text, want in zip(texts, theirs.encode_batch(texts, add_special_tokens=False)):
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want.ids
        assert ours.decode(ids) == theirs.decode(want.ids, skip_special_tokens=False)


def test_secret_spans_and_redaction(spark):
    key = "AKIA" + "ABCDEFGHIJ123456"
    rows = [(1, f"é token = 'abcdefghijkl99' {key} x", "a/b"), (2, "password: shared-example-1", "a/b"), (3, "password: shared-example-1", "b/b"),
            (4, "password: shared-example-1", "c/b"), (5, None, None), (6, "nothing here", "a/b"), (6, "token: short", "a/b")]
    found = {r["text"]: r["spans"] for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [(s["start"], s["end"], s["kind"], s["live"]) for s in found[rows[0][1]] if s["kind"] < 3] == [(2, 25, 0, True), (27, 47, 1, True)]
    assert [(s["owners"], s["live"]) for s in found[rows[1][1]] if s["kind"] == 0] == [(3, False)] and not found[None]
    left = [r["text"] for r in secrets.redact(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()]
    assert "é <secret>' <secret> x" in left and left.count(rows[1][1]) == 3 and "nothing here" in left


def test_generic_token_with_a_late_digit_or_letter(spark):
    # Tokens made up for this test.
    rows = [("Q" * 60 + "7",), ("7" * 60 + "Q",), ("Q" * 60,), ("7" * 60,)]
    found = secrets.scan_secrets(spark.createDataFrame([(t, "a/b") for t, in rows], "text string, source string")).collect()
    assert {r["text"]: [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == 3] for r in found} == {
        rows[0][0]: [(0, 61)], rows[1][0]: [(0, 61)], rows[2][0]: [], rows[3][0]: []}


def test_languages_are_told_apart(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/documents.parquet").filter("lang is not null and text is not null and char_length(text) > 60")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(rows.filter(~held))
    got = language.identify(rows.filter(held).select("lang", "text"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 0.97 * len(got)
    odd = language.identify(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), model).collect()
    assert {(r["lang_pred"], r["score"], r["rejected"]) for r in odd} == {("und", 0.0, True)}


@pytest.mark.parametrize("low, high, count", [(1, 2048, 3000), (400, 1100, 3000), (2048, 2048, 3), (1, 1, 5), (1500, 1500, 4), (1, 1, 0)])
def test_packing_plan(low, high, count):
    rng = random.Random(5)
    histogram = collections.Counter(rng.randint(low, high) for _ in range(count))
    placed, sequences = collections.Counter(), collections.defaultdict(list)
    for length, first, n, sequence, offset in packing.plan_sequences(histogram):
        assert first == placed[length]
        placed[length] += n
        for i in range(n):
            sequences[sequence + i].append((offset, length))
    assert placed == histogram
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    if low < 500 and count > 1000:
        assert len(sequences) <= 1.05 * sum(n * c for n, c in histogram.items()) / 2048


def test_packed_pieces(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs, want = Tokenizer.from_file(path), []
    for r in docs.collect():
        ids = np.array(theirs.encode(r["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        want += [(str(r["doc_id"]), i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    rows = packing.pack(docs, path, size=64).collect()
    assert sorted((str(r["doc_id"]), r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == sorted(want)


def test_personal_data(spark):
    text = "é mail a.b@mail1.example.com at 10.0.0.1 or 999.1.1.1, card 4111 1111 1111 1111, call +1 (217) 555-7713 or (312) 555-0147 on 2024-05-17"
    rows = {r["doc_id"]: r["spans"] for r in personal.find_personal(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()}
    assert [(s["kind"], text[s["start"]:s["end"]], s["base"]) for s in rows[1]] == [
        ("email", "a.b@mail1.example.com", True), ("ip", "10.0.0.1", True), ("card", "4111 1111 1111 1111", True),
        ("phone", "+1 (217) 555-7713", True), ("phone", "(312) 555-0147", False)]
    assert rows[2] == rows[3] == []


def test_archive_round_trip(spark):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "x", None), (4, "x", ""), (None, "x", "y"), (5, "x", "z" * 70_000)]
    rows = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(rows) == 6
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in rows}
    assert got == {1: (9, "revisit", 2), 2: (9, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None),
                   None: (1, "response", None), 5: (70_000, "response", None)}
    assert {r["payload_digest"] for r in rows if r["page_id"] in (1, 2)} == {warc.digest("<p>é</p>".encode())}


def test_package_directory_with_many_members_and_comment():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for i in range(66_000):  # more than a plain directory can count
            package.writestr(f"m{i}", str(i))
        package.comment = b"a comment with PK\5\6 in it"
    package = warc.Package(pa.BufferReader(file.getvalue()))
    assert len(package.members) == 66_000 and package.read("m65999") == b"65999" and package.read("m65999", 1, 2) == b"59"


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for table in (quality.clean_lines(none), exact.mark_copies(none), near.mark_near_copies(none), repeats.remove_repeats(none),
                  secrets.scan_secrets(none), secrets.redact(none), language.identify(none, language.fit_languages(none)),
                  packing.pack(none, vocabulary), personal.find_personal(none), bpe.encode_decode(none, vocabulary),
                  warc.archive_pages(none, "doc_id", "source", "text")):
        assert table.collect() == []
