"""Toxicity by a classifier chain over words.

The categories are judged one after the other. Each has a linear model over the
words and word stems a text holds and over the probabilities of the categories before it. So
that later models learn from probabilities as they will see them, those come
from models that were trained without the text in question (out of fold).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")


#: Letters that stand for all forms of a word.
STEM = 4


def words_of(text: str | None) -> set[str]:
    """Distinct words of a whole text in lower case, and their stems, which end in ``*``."""
    words = set(_WORD.findall(text.lower())) if text else set()
    return words | {w[:STEM] + "*" for w in words}


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 300) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the intercept last, by accelerated gradient steps."""
    x = np.column_stack([x, np.ones(len(x), np.float32)]).astype(np.float32)
    penalty = np.r_[np.full(x.shape[1] - 1, ridge), 0].astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(30):  # the largest eigenvalue bounds the curvature, and so the step
        v = x.T @ (x @ v)
        v /= max(float(np.linalg.norm(v)), 1e-12)
    rate = 1 / (0.25 * float(np.linalg.norm(x @ v)) ** 2 * 1.05 + ridge)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        new = ahead - rate * (x.T @ (_sigmoid(x @ ahead) - y) + penalty * ahead)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass(frozen=True)
class ChainModel:
    """``weights[k]``: of the vocabulary, of the categories before k, and the intercept."""

    categories: tuple[str, ...]
    vocabulary: dict[str, int]
    weights: list[np.ndarray] = field(default_factory=list)

    def features(self, texts: Sequence[str | None]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.vocabulary)), np.float32)
        known = self.vocabulary.keys()
        for row, text in zip(x, texts, strict=True):
            row[[self.vocabulary[w] for w in known & words_of(text)]] = 1
        return x

    def predict(self, x: np.ndarray) -> np.ndarray:
        """A probability for each text and category, in chain order."""
        for w in self.weights:
            x = np.column_stack([x, _sigmoid(x @ w[:-1] + w[-1])])
        return x[:, len(self.vocabulary) :]


def _word_counts(n_categories: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, positive = Counter(), [Counter() for _ in range(n_categories)]
        for batch in batches:
            for text, labels in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = words_of(text)
                every.update(words)
                for counter, label in zip(positive, labels, strict=True):
                    if label:
                        counter.update(words)
        for k, counter in enumerate(positive):
            words = list(every)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([k] * len(words), pa.int32()), pa.array([every[w] for w in words], pa.int64()),
                 pa.array([counter[w] for w in words], pa.int64())], ["word", "category", "n", "n_positive"])

    return count


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], text: str = "text", doc_id: str = "doc_id",
    sample: int = 16_000, words: int = 300, folds: int = 5,
) -> ChainModel:
    """Learn ``categories``, 0/1 columns of ``labels``, in the given order.

    The model is fitted on at most ``sample`` labelled documents, those with the
    smallest hashes of their ids, and looks at the ``words`` words of each
    category that tell its two sides apart best. Labels with a null are left out;
    of several labels for one id, 1 wins. Without labelled texts every
    probability is 0.
    """
    known = labels.select(F.col(doc_id).alias("id"), *[F.col(c).cast("int").alias(f"c{k}") for k, c in enumerate(categories)]).dropna()
    known = known.groupBy("id").agg(F.array(*[F.max(f"c{k}") for k in range(len(categories))]).alias("labels"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id").where("text is not null")

    found = rows.select("text", "labels").mapInArrow(_word_counts(len(categories)), "word string, category int, n long, n_positive long")
    found = found.groupBy("category", "word").agg(F.sum("n").alias("n"), F.sum("n_positive").alias("p")).where("n >= 5")
    totals = rows.agg(F.count("*"), *[F.sum(F.col("labels")[k]) for k in range(len(categories))]).first()
    n_docs = totals[0]
    vocabulary: dict[str, int] = {}
    for k, positives in enumerate(totals[1:]):
        if not positives or positives == n_docs:
            continue
        share = F.lit(positives / n_docs)
        # How far a word's positives lie from what its frequency alone would give, in standard deviations.
        gap = F.abs(F.col("p") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
        for r in found.where(F.col("category") == k).orderBy(gap.desc(), "word").limit(words).select("word").collect():
            vocabulary.setdefault(r[0], len(vocabulary))

    blank = ChainModel(tuple(categories), vocabulary)

    @F.arrow_udf("array<int>")
    def held(texts: pa.Array) -> pa.Array:
        return pa.array(([vocabulary[w] for w in vocabulary.keys() & words_of(t.as_py())] for t in texts), pa.list_(pa.int32()))

    data = rows.select("id", "labels", held("text").alias("held")).collect()
    data.sort(key=lambda r: (r["id"], r["held"]))
    x = np.zeros((len(data), len(vocabulary)), np.float32)
    for row, r in zip(x, data, strict=True):
        row[r["held"]] = 1
    y = np.array([r["labels"] for r in data], np.float32).reshape(len(data), len(categories))
    fold = np.arange(len(data)) % folds
    for k in range(len(categories)):
        if len(data) <= folds:
            blank.weights.append(np.r_[np.zeros(x.shape[1]), -30].astype(np.float32))
            x = np.column_stack([x, np.zeros(len(x), np.float32)])
            continue
        blank.weights.append(_logistic(x, y[:, k]))
        unseen = np.zeros(len(x), np.float32)
        for f in range(folds):
            w = _logistic(x[fold != f], y[fold != f, k])
            unseen[fold == f] = _sigmoid(x[fold == f] @ w[:-1] + w[-1])
        x = np.column_stack([x, unseen])
    return blank


def predict_toxicity(text: str | Column, model: ChainModel) -> Column:
    """Probabilities of the model's categories, in its order, of each whole text.

    A null or empty text holds no words and gets what the intercepts give.
    """

    @F.arrow_udf("array<float>")
    def predict(texts: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(texts), 500):
            out += model.predict(model.features(texts[i : i + 500].to_pylist())).tolist()
        return pa.array(out, pa.list_(pa.float32()))

    return predict(text)
