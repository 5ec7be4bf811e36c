"""Byte-pair encoding and decoding with public vocabularies.

Texts are cut where no token can cross, and each distinct piece is encoded once
per batch of work.  A piece without such a cut is encoded as a tree: its halves
on their own, then the tokens around each join again over a growing window until
the window's outer tokens agree with both sides.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.llm.text import documents

LONG = 512  # bytes above which a piece is encoded as a tree
CACHED = 400_000  # distinct pieces a task remembers
END = b"\xff"  # marks a word's end; UTF-8 has no such byte
# Split patterns of the two vocabularies.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
BYTES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CUTS = regex.compile(rf" (?=[^{SPACE}])")
BLANK = regex.compile(rf"[{SPACE}]|$")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def tree_encode(piece: bytes, encode: Callable[[bytes], list[int]], width: Callable[[int], int], long: int = LONG) -> list[int]:
    """Tokens of ``piece``: those of both halves, with the join encoded anew.

    The window around the join doubles until its encoding begins with the left
    half's tokens and ends with the right half's, up to a token boundary on either
    side of the join; with no agreement it reaches the whole piece.
    """
    if len(piece) <= long:
        return encode(piece)
    middle = len(piece) // 2
    left = tree_encode(piece[:middle], encode, width, long)
    right = tree_encode(piece[middle:], encode, width, long)
    reach = 16
    while reach < max(len(left), len(right)):
        a, b = left[-reach:], right[:reach]
        start, stop = middle - sum(map(width, a)), middle + sum(map(width, b))
        window = encode(piece[start:stop])
        head = len(os.path.commonprefix([window, a]))
        tail = len(os.path.commonprefix([window[::-1], b[::-1]]))
        # At least half of the window's tokens on either side are as they were.
        if head >= reach // 2 and tail >= reach // 2 and head + tail <= len(window):
            return left[:len(left) - len(a)] + window + right[len(b):]
        reach *= 2
    return encode(piece)


class Codec:
    """Encoder and decoder for a vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters, vocabulary = byte_letters(), data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.by_word = data["model"].get("end_of_word_suffix") == "</w>"
        ranks = {}
        for token, rank in vocabulary.items():
            if token not in self.special:
                word_end = self.by_word and token.endswith("</w>")
                ranks[bytes(letters[c] for c in (token[:-4] if word_end else token)) + END * word_end] = rank
        self.tokens = dict((i, t) for t, i in [*vocabulary.items(), *self.special.items()])
        self.bytes = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}
        # Ranks order the merges, and ids are ranks.
        self.merger = tiktoken.Encoding("pieces", pat_str=BYTES.pattern, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.splitter = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def width(self, token: int) -> int:
        return len(self.bytes[token])

    def piece(self, piece: bytes) -> list[int]:
        return tree_encode(piece, self.merger._encode_single_piece, self.width)

    def ids(self, pieces: Iterable[bytes]) -> bytes:
        merge = self.merger._encode_single_piece
        return array("I", [i for p in pieces for i in (merge(p) if len(p) <= LONG else self.piece(p))]).tobytes()

    def chunk(self, chunk: str) -> bytes:
        """Ids of a part of a text that no token crosses; a part for byte-level vocabularies follows a space."""
        if self.by_word:
            lower = unicodedata.normalize("NFC", chunk)
            lower = "".join(map(str.lower, lower)) if "Σ" in lower else lower.lower()
            ids = self.ids([p.encode() + END for p in WORDS.findall(lower)])
        elif BLANK.match(chunk):
            raise ValueError("a run of white space cannot be cut")
        elif len(chunk) < LONG // 4:
            ids = array("I", self.merger.encode_ordinary(" " + chunk)).tobytes()
        else:
            ids = self.ids([p.encode() for p in BYTES.findall(" " + chunk)])
        if len(self.known) >= CACHED:
            self.known.clear()
        self.known[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers; names of special tokens give their ids."""
        if "<|" in text and len(parts := self.splitter.split(text)) > 1:
            return b"".join(self.special[p].to_bytes(4, "little") if p in self.special else self.encode(p) for p in parts)
        known, chunk = self.known.get, self.chunk
        if self.by_word:
            # Python also splits at four control characters that are no white space here.
            chunks = [text] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
            return b"".join([known(c) or chunk(c) for c in chunks])
        first, *rest = text.split(" ")
        try:
            return self.ids(p.encode() for p in BYTES.findall(first)) + b"".join([known(c) or chunk(c) for c in rest])
        except ValueError:
            first, *rest = CUTS.split(text)
            return self.ids(p.encode() for p in BYTES.findall(first)) + b"".join([known(c) or chunk(c) for c in rest])

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; vocabularies by word have no decoder, so their tokens are joined by spaces."""
        if self.by_word:
            return " ".join(map(self.tokens.__getitem__, array("I", ids)))
        return b"".join(map(self.bytes.__getitem__, array("I", ids))).decode(errors="replace")


def codec(path: str) -> Codec:
    """The codec for ``path``; a Python worker that serves several tasks loads it once."""
    kept = sys.modules.setdefault("annolytics_codecs", ModuleType("annolytics_codecs")).__dict__
    if path not in kept:
        kept[path] = Codec(path)
    return kept[path]


def encode_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ids (binary, little-endian 32-bit integers), decoded.

    ``vocabulary`` is a file that all machines have.  A null text counts as empty and has no ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary)
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, len(batch), 200)):
                ids = [coder.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())],
                                      [id_col, "ids", "decoded"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(run, f"`{id_col}` {id_type}, ids binary, decoded string")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = encode_decode(documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
