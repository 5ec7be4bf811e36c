"""Personal data in texts: patterns, and a linear-chain conditional random field.

Patterns find e-mail and network addresses, payment cards and international phone
numbers.  The random field labels words that hold digits by their shape and their
neighbours, and so adds local phone numbers and identity numbers.  Words without a
digit are never part of those, so a text falls into short runs of words with digits,
which are decoded by Viterbi, many at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.llm.personal_examples import EXAMPLES
from annolytics.llm.text import documents

# A run of characters is read once: if its start begins no match, nor does any later place in it.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
NOT_DIGITS = re.compile(r"[^0-9]+")
BLANK = re.compile(r"[\x20\x09-\x0D]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", "phone", "number")
EDGES = "\"'“”«»,;:!?.|"  # marks around a word that are not part of it


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the leftmost matches of each pattern that pass its check, in order."""
    spans = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]] if "@" in text else []
    if DIGITS.search(text):
        spans += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(int(p[-9:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = NOT_DIGITS.sub("", m[0])
                if 12 <= len(digits) <= 19 and luhn(digits):
                    spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(spans)


def digit_runs(text: str) -> list[list[tuple[int, int]]]:
    """Words with digits, as runs of words that only white space separates."""
    runs, last = [], -1
    for m in DIGITS.finditer(text):
        if m.start() < last:
            continue
        start = m.start()
        while start > 0 and not BLANK.match(text, start - 1):
            start -= 1
        found = BLANK.search(text, m.end())
        end = found.start() if found else len(text)
        if runs and not text[last:start].strip(" \t\n\x0b\x0c\r"):
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
        last = end
    return runs


def shape(word: str) -> str:
    """Digits as 9 and letters as a, without the marks around the word."""
    return re.sub(r"[^\W\d_]+", "a", DIGITS.sub(lambda m: "9" * min(len(m[0]), 12), word.strip(EDGES)))


def features(text: str, run: list[tuple[int, int]]) -> list[list[str]]:
    """Shape features of each word of a run: its own, its neighbours' and the word before the run."""
    shapes = [shape(text[a:b]) for a, b in run]
    before = text[max(0, run[0][0] - 24):run[0][0]].split()
    cue = before[-1].strip(EDGES).lower() if before else ""
    padded = ["<", *shapes, ">"]
    return [["any", f"is {s}", f"digits {min(s.count('9'), 12)}", f"marks {re.sub('[9a]+', '', s)}", f"after {p}", f"before {n}",
             f"cue {cue}" if not i else "inside"] for i, (p, s, n) in enumerate(zip(padded, shapes, padded[2:]))]


@dataclass
class Field:
    """Weights of a linear-chain random field: features x labels, label x next label."""

    index: dict[str, int]
    words: np.ndarray
    steps: np.ndarray

    def scores(self, runs: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Runs x longest x labels scores, and the runs' lengths."""
        lengths = np.array([len(r) for r in runs])
        out = np.zeros((len(runs), lengths.max(), self.words.shape[1]))
        for i, run in enumerate(runs):
            for t, names in enumerate(run):
                out[i, t] = self.words[[self.index[f] for f in names if f in self.index]].sum(0)
        return out, lengths

    def decode(self, runs: list[list[list[str]]]) -> list[np.ndarray]:
        """The best labels of each run (Viterbi); runs of like length are decoded together."""
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        found: list[np.ndarray] = [np.zeros(0, int)] * len(runs)
        at = 0
        while at < len(order):
            longest = 2 * len(runs[order[at]])
            part = [i for i in order[at:at + 4096] if len(runs[i]) <= longest]
            at += len(part)
            scores, lengths = self.scores([runs[i] for i in part])
            best, back = scores[:, 0], np.zeros(scores.shape, int)
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.steps
                going = (lengths > t)[:, None]
                back[:, t] = np.where(going, ways.argmax(1), np.arange(len(self.steps)))
                best = np.where(going, ways.max(1) + scores[:, t], best)
            labels = np.zeros(scores.shape[:2], int)
            labels[:, -1] = best.argmax(1)
            for t in range(scores.shape[1] - 1, 0, -1):
                labels[:, t - 1] = back[np.arange(len(part)), t, labels[:, t]]
            for i, row, n in zip(part, labels, lengths):
                found[i] = row[:n]
        return found


def train(examples: str = EXAMPLES, rounds: int = 400, rate: float = 0.3, decay: float = 0.002) -> Field:
    """Fit the field to labelled lines by gradient ascent on the likelihood."""
    runs, labels = [], []
    for line in filter(None, examples.splitlines()):
        text, marked = "", []
        for part in re.split(r"(\[(?:phone|number) [^\]]+\])", line):
            if found := re.fullmatch(r"\[(\w+) (.+)\]", part):
                marked.append((len(text), len(text) + len(found[2]), LABELS.index(found[1])))
                part = found[2]
            text += part
        for run in digit_runs(text):
            runs.append(features(text, run))
            labels.append([next((k for a, b, k in marked if a < end and start < b), 0) for start, end in run])
    index = {f: i for i, f in enumerate(sorted({f for run in runs for names in run for f in names}))}
    k = len(LABELS)
    field = Field(index, np.zeros((len(index), k)), np.zeros((k, k)))
    ids = [[np.array([index[f] for f in names]) for names in run] for run in runs]
    for _ in range(rounds):
        words, steps = -decay * len(runs) * field.words, -decay * len(runs) * field.steps
        for run, gold in zip(ids, labels):
            score = np.stack([field.words[i].sum(0) for i in run])
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[0] = score[0]
            for t in range(1, len(run)):
                ahead[t] = score[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + field.steps, axis=0)
            for t in range(len(run) - 2, -1, -1):
                behind[t] = np.logaddexp.reduce(field.steps + score[t + 1] + behind[t + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            for t, names in enumerate(run):
                change = -np.exp(ahead[t] + behind[t] - total)
                change[gold[t]] += 1
                words[names] += change
                if t:
                    steps -= np.exp(ahead[t - 1][:, None] + field.steps + score[t] + behind[t] - total)
                    steps[gold[t - 1], gold[t]] += 1
        field.words += rate * words / len(runs) * 5
        field.steps += rate * steps / len(runs) * 5
    return field


def added_spans(texts: list[str], base: list[list[tuple[int, int, int]]], field: Field) -> list[list[tuple[int, int, str]]]:
    """(start, end, label) of the field's finds in each text that do not overlap its pattern spans."""
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    places, runs = [], []
    for i, text in enumerate(texts):
        for run in digit_runs(text):
            places.append((i, run))
            runs.append(features(text, run))
    # Where pattern spans start, and how far those up to each of them reach.
    starts = [[a for a, _, _ in spans] for spans in base]
    reach = [list(accumulate((b for _, _, b in spans), max)) for spans in base]
    for (i, run), labels in zip(places, field.decode(runs) if runs else []):
        t = 0
        while t < len(run):
            stop = t + 1
            while stop < len(run) and labels[stop] == labels[t]:
                stop += 1
            if labels[t]:
                text = texts[i][run[t][0]:run[stop - 1][1]]
                start = run[t][0] + len(text) - len(text.lstrip(EDGES))
                end = start + len(text.strip(EDGES))
                before = bisect_left(starts[i], end)
                if not before or reach[i][before - 1] <= start:
                    found[i].append((start, end, LABELS[labels[t]]))
            t = stop
    return found


def find_personal(docs: DataFrame, id_col: str = "doc_id", text: str = "text", field: Field | None = None) -> DataFrame:
    """One row per document: ``id_col`` and spans, an array of (start, end, kind, base), by start and kind.

    Positions count code points, the end is exclusive.  ``base`` is true for pattern
    finds.  A null text has no spans.  Names and addresses without digits are not looked for.
    """
    field = field or train()
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("base", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, len(whole), 1000)):
                texts = [t or "" for t in batch.column(1).to_pylist()]
                base = [pattern_spans(t) for t in texts]
                spans = []
                for own, more in zip(base, added_spans(texts, base, field)):
                    rows = [(a, k, b, KINDS[k], True) for a, k, b in own] + [(a, len(KINDS), b, k, False) for a, b, k in more]
                    spans.append([{"start": a, "end": b, "kind": k, "base": is_base} for a, _, b, k, is_base in sorted(rows)])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], [id_col, "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(
        run, f"`{id_col}` {id_type}, spans array<struct<start:int,end:int,kind:string,base:boolean>>")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    found = find_personal(documents(spark, data_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
