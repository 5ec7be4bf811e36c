"""Round trips through files of coded token ids.  All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from annolytics.llm import coded_tokens as coded


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(coded, "LANES", 4)
    monkeypatch.setattr(coded, "ROWS", 3)
    monkeypatch.setattr(coded, "SEGMENTS", 2)


def written(documents, coder):
    sink = pa.BufferOutputStream()
    out = coded.Writer(sink, coder, pa.string())
    for name, ids in documents:
        out.add(name, ids)
    out.close()
    return sink.getvalue()


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_files_return_what_went_in(small_blocks, size):
    rng = np.random.default_rng(size)
    documents = [(str(i), np.minimum(rng.geometric(0.1, n), size).astype(np.uint32) - 1) for i, n in enumerate([1, 5, 24, 60, 1, 2, 13, 200, 3])]
    counts = dict(zip(*np.unique(np.concatenate([d for _, d in documents]), return_counts=True)))
    table = coded.frequency_table(counts, size)
    assert table.sum() == 1 << coded.SCALE and table.min() >= 1
    coder = coded.Coder(table)
    reader = coded.Reader(pa.BufferReader(written(documents, coder)), coder)
    got, start = [], 0
    for segment in random.Random(1).sample(range(len(reader.index)), len(reader.index)):  # in any order
        got += [(first, name, np.concatenate(list(parts)).tolist()) for name, first, parts in reader.documents(segment)]
    for (first, name, ids), (want_name, want) in zip(sorted(got), documents, strict=True):
        assert (first, name, ids) == (start, want_name, want.tolist())
        start += len(want)


def test_changed_bytes_are_found(small_blocks):
    coder = coded.Coder(coded.frequency_table({0: 5, 1: 7}, 2))
    data = bytearray(written([("a", np.array([0, 1, 1, 0, 1] * 9, np.uint32))], coder).to_pybytes())
    data[3] ^= 1
    with pytest.raises(ValueError, match="has changed"):
        coded.Reader(pa.BufferReader(bytes(data)), coder).ids(0)
    with pytest.raises(ValueError, match="not a finished file"):
        coded.Reader(pa.BufferReader(bytes(data[:-1])), coder)


def test_size_is_close_to_the_entropy():
    ids = np.random.default_rng(3).geometric(0.02, 600_000).astype(np.uint32)
    counts = np.bincount(ids)
    coder = coded.Coder(coded.frequency_table({i: int(n) for i, n in enumerate(counts) if n}, len(counts)))
    p = counts[counts > 0] / len(ids)
    assert len(written([("a", ids)], coder)) < 1.04 * len(ids) * -(p * np.log2(p)).sum() / 8


def test_documents_through_files(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab cdé \n.") for _ in range(rng.randint(0, 300))) for _ in range(60)] + [None, "", "x y " * 90_000]
    rows = [(i * 7 % 63 - 5, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "same id", 1)]
    got = sorted(map(tuple, coded.code_documents(spark.createDataFrame(rows, "doc_id long, text string, start int"), path).collect()),
                 key=lambda r: r[1])
    theirs, start, found = Tokenizer.from_file(path), 0, []
    for doc, at, count, _ in got:
        assert at == start
        start += count
        found.append(doc)
    assert found == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    want = [np.array(theirs.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for _, t, _ in rows]
    assert sorted((r[2], r[3]) for r in got) == sorted((len(ids), zlib.crc32(ids)) for ids in want)


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert coded.code_documents(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
