"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter trigrams, weighted by TF-IDF and scaled to
length 1. Each language is summed up by a few centroids (its registers, mixed
texts, shouting), found by clustering. A text gets the language of the centroid
with the highest cosine; one that is further from it than nearly all learned
texts are is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm.text import chunks, lower_ascii, utf8

FEATURES = 4096
_SPREAD = np.uint32(0x9E3779B1)


def _letters(data: np.ndarray) -> np.ndarray:
    """Lower-case bytes in which everything but letters is a space."""
    table = np.full(256, 32, np.uint8)
    table[97:123] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table[lower_ascii(data)]


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Trigrams of each text, hashed to ``FEATURES`` columns."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, FEATURES), np.float32)
    b = _letters(data).astype(np.uint32)
    code = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * _SPREAD) >> np.uint32(20)
    text = np.repeat(np.arange(n), np.diff(offsets))[: len(code)]
    at = text * FEATURES + code
    inside = np.ones(len(code), bool)
    for back in (1, 2):  # trigrams that reach into the next text
        edge = offsets[1:-1] - back
        inside[edge[(edge >= 0) & (edge < len(code))]] = False
    return np.bincount(at[inside], minlength=n * FEATURES).reshape(n, FEATURES).astype(np.float32)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * weights
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


def _blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Trigram counts of a few hundred texts at a time."""
    data, offsets = utf8(texts)
    for i, j in chunks(offsets):
        for k in range(i, j, 256):
            part = offsets[k : min(k + 256, j) + 1]
            yield trigram_counts(data[part[0] : part[-1]], part - part[0])


@dataclass(frozen=True)
class LanguageModel:
    """``languages[i]`` and ``reach[i]`` belong to row i of ``centroids``."""

    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray
    weights: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each text and the cosine with it."""
        found = [_vectors(c, self.weights) @ self.centroids.T for c in _blocks(texts)]
        cosine = np.concatenate(found) if found else np.zeros((0, max(1, len(self.languages))))
        return cosine.argmax(1), cosine.max(1)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each trigram the texts of this task that hold it; feature -1 counts the texts."""
    found, n = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for counts in _blocks(batch.column(0)):
            found += (counts > 0).sum(0)
            n += len(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.r_[n, found])], ["feature", "n"])


def fit_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", per_language: int = 500, centroids: int = 4
) -> LanguageModel:
    """Learn every language that ``lang`` names.

    Trigram weights count all rows of ``docs``. The centroids come from at most
    ``per_language`` texts of each language, those with the smallest hashes of
    their ids. Rows without text or language are left out; without any row the
    model knows no language.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    docs = docs.where("text is not null and lang is not null")
    counts = docs.select("text").mapInArrow(_document_counts, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    df = np.zeros(FEATURES + 1)
    for feature, n in counts.collect():
        df[feature + 1] = n
    weights = (np.log((1 + df[0]) / (1 + df[1:])) + 1).astype(np.float32)

    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = docs.select("id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    sample = docs.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"])

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "text"]).head(per_language)
        x = np.concatenate([_vectors(c, weights) for c in _blocks(pa.array(group["text"], pa.string()))])
        seeds = [0]
        while len(seeds) < min(centroids, len(x)):  # each next seed is the text least like the ones before
            seeds.append(int((x @ x[seeds].T).max(1).argmin()))
        centre = x[seeds]
        for _ in range(12):
            own = (x @ centre.T).argmax(1)
            total = np.stack([x[own == k].sum(0) if (own == k).any() else centre[k] for k in range(len(centre))])
            centre = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-12)
        near = x @ centre.T
        own = near.argmax(1)
        reach = [float(np.quantile(near[own == k, k], 0.01)) if (own == k).any() else 1.0 for k in range(len(centre))]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "reach": reach, "centroid": list(centre.astype(np.float32))})

    rows = sample.groupBy("lang").applyInPandas(cluster, "lang string, reach double, centroid array<float>").collect()
    rows.sort(key=lambda r: (r["lang"], r["reach"], r["centroid"][:9]))
    centre = np.array([r["centroid"] for r in rows], np.float32).reshape(len(rows), FEATURES)
    return LanguageModel([r["lang"] for r in rows], centre, np.array([r["reach"] for r in rows]), weights)


def identify_language(text: str | Column, model: LanguageModel) -> Column:
    """``lang`` (the nearest learned language), ``score`` (0 to 1) and ``rejected`` of each whole text.

    A null text, one without any letter, and every text under an empty model is
    ``und`` with score 0. ``rejected`` marks texts that lie further out than 99
    in 100 learned ones, among them languages that the model has not seen.
    """
    text = F.col(text) if isinstance(text, str) else text
    kind = "struct<lang:string,score:double,rejected:boolean>"
    nothing = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not model.languages:
        return nothing.cast(kind)

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        own, cosine = model.nearest(texts)
        langs = pa.array(model.languages).take(pa.array(own))
        score = pa.array(np.clip(cosine, 0, 1).astype(np.float64))
        return pa.StructArray.from_arrays([langs, score, pa.array(cosine < model.reach[own])], ["lang", "score", "rejected"])

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing.cast(kind))
