"""Language identification by nearest centroid.

A text is its byte trigrams, hashed into a fixed number of places, weighted by
TF-IDF and scaled to length 1.  Each language has several centroids, clustered by
cosine from labelled texts; the nearest one names the language, and texts further
from it than nearly all of its own members are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.llm.arrays import LOWER, utf8
from annolytics.llm.text import documents

PLACES = 4096  # places that trigrams are hashed into
CENTROIDS = 4  # for each language
SAMPLE = 1000  # labelled texts of each language that a model is fitted on
LETTER = regex.compile(r"\p{L}")


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts x PLACES counts; letters are taken in lower case, everything but letters as a space."""
    low = LOWER[data].astype(np.uint32)
    # É and the like: a capital of the Latin-1 block differs from its small letter by one bit.
    after = np.zeros(len(low), bool)
    after[1:] = data[:-1] == 0xC3
    low[after & (data >= 0x80) & (data < 0x9F)] += 32
    low[(low < 97) | ((low > 122) & (low < 128))] = 32
    if len(low) < 3:
        return np.zeros((len(offsets) - 1, PLACES), np.float32)
    place = ((low[:-2] * np.uint32(65536) + low[1:-1] * np.uint32(256) + low[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    inside = np.ones(len(place), bool)
    for cut in (offsets[1:-1] - 1, offsets[1:-1] - 2):
        inside[cut[(cut >= 0) & (cut < len(place))]] = False
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    counts = np.bincount((text * PLACES + place)[inside], minlength=(len(offsets) - 1) * PLACES)
    return counts.reshape(-1, PLACES).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    language: np.ndarray  # index of each centroid's language
    reach: np.ndarray  # least cosine of nearly all members of each centroid

    def vectors(self, column: pa.Array) -> np.ndarray:
        return unit(np.log1p(trigram_counts(*utf8(column))) * self.idf)


def fit(texts: pa.Array, languages: list[str], seed: int = 3) -> Model:
    """Cluster each language's texts into at most CENTROIDS centroids by cosine."""
    counts = np.concatenate([np.log1p(trigram_counts(*utf8(texts.slice(i, 500)))) for i in range(0, len(texts), 500)])
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    rows, names = unit(counts * idf), sorted(set(languages))
    labels, rng = np.array([names.index(x) for x in languages]), np.random.default_rng(seed)
    centroids, owner, reach = [], [], []
    for k in range(len(names)):
        own = rows[labels == k]
        centres = own[rng.choice(len(own), min(CENTROIDS, len(own)), replace=False)]
        for _ in range(15):
            nearest = (own @ centres.T).argmax(1)
            centres = unit(np.stack([own[nearest == c].sum(0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
        near = own @ centres.T
        for c, centre in enumerate(centres):
            members = near[near.argmax(1) == c, c]
            centroids.append(centre)
            owner.append(k)
            reach.append(np.quantile(members, 0.01) if len(members) else 1.0)
    return Model(names, idf, np.stack(centroids), np.array(owner), np.array(reach))


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Model | None:
    """A model fitted on about ``sample`` texts of each language, chosen by a hash; none without labelled texts."""
    labelled = docs.filter(F.col(lang).isNotNull() & (F.char_length(text) > 0))
    sizes = {r[lang]: r["n"] for r in labelled.groupBy(lang).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, sample / n)])
    drawn = labelled.filter(F.pmod(F.xxhash64(id_col, text), F.lit(1 << 20)) < share[F.col(lang)] * (1 << 20))
    table = drawn.select(text, lang).toArrow()
    if not len(table):
        return None
    return fit(table.column(0).combine_chunks(), table.column(1).to_pylist())


def identify(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``docs`` without its text, with lang_pred, score (cosine with the nearest centroid) and rejected.

    Null texts and texts without letters are ``und`` with score 0 and rejected; so is
    everything without a model.  Columns of those names in ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, len(whole), 256)):
                column = batch.column(batch.schema.get_field_index(text))
                letters = np.array([bool(t and LETTER.search(t)) for t in column.to_pylist()])
                if model is None:
                    names, score, rejected = ["und"] * len(batch), np.zeros(len(batch)), np.ones(len(batch), bool)
                else:
                    near = model.vectors(column) @ model.centroids.T
                    best = near.argmax(1)
                    score = np.where(letters, np.clip(near.max(1), 0, 1), 0).astype(np.float64)
                    rejected = ~letters | (score < model.reach[best])
                    names = [model.languages[k] if ok else "und" for k, ok in zip(model.language[best].tolist(), letters)]
                keep = [i for i, name in enumerate(batch.schema.names) if name != text]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i) for i in keep), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                    [*(batch.schema.names[i] for i in keep), "lang_pred", "score", "rejected"])

    rest = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)
    return docs.mapInArrow(run, f"{rest}{', ' if rest else ''}lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, chosen by id, is held out from fitting."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_languages(docs.filter(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return identify(docs.select("doc_id", "held_out", "text"), model)
